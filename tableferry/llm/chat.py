"""Convert conversations to training examples, one per reply, using built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from tableferry.functions.paths import column

TURNS_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    The three delimiters and the ``reserved`` strings are special tokens. Inside a role or text,
    each is escaped by inserting a backslash after its first character, even if backslashes are
    already there. This prevents delimiter injection and keeps the escaping reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        special_tokens = self._controls
        leading_chars = {token[:1] for token in special_tokens} | {"\\"}
        for token in special_tokens:
            is_prefix = sum(other.startswith(token) for other in special_tokens) > 1
            if (
                len(token) < 2
                or token[0] == "\\"
                or leading_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {token!r} could be confused with another"
                )

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in ``text``."""
        return regexp_replace(text, f"({self._leads()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, rf"({self._leads()})\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Format one turn from an already escaped role and text."""
        start, separator, end = map(
            lit, (self.turn_start, self.text_start, self.turn_end)
        )
        return concat(start, role, separator, text, end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` structs."""

        def parse_turn(turn: Column) -> Column:
            content = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                split_part(content, lit(self.text_start), lit(n)) for n in (1, 2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = array_remove(split(formatted, _literal(self.turn_end)), "")
        return transform(turns, parse_turn)

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _leads(self) -> str:
        """Build a regex matching the first character of any special token, escaped or not."""
        return "|".join(
            rf"{_literal(t[0])}(?=\\*+{_literal(t[1:])})" for t in self._controls
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    assistant_role: str = "assistant",
    keep_unanswered: bool = False,
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Build one training example per assistant turn, with all preceding turns as context.

    ``columns`` names the conversation ID, turn number, role and text columns. The result has the
    conversation ID, ``n_turns``, ``formatted``, ``loss_start``, ``loss_end`` and ``is_last``. The
    loss mask covers only the last reply's text, at the zero-based code point offsets
    ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that doesn't end in a reply
    also produces its full transcript with an empty loss mask, so no turn is lost.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), then role and
    text, and duplicate rows are kept. Rows with a null conversation ID form one conversation. Other
    columns are ignored, and empty input returns no rows. The last example is necessarily as long as
    its conversation, but a long conversation's examples are built across multiple tasks.
    """
    conv_id, turn_number, role, text = map(column, columns)
    role, text = (coalesce(value, lit("")) for value in (role, text))
    turn = struct(
        turn_number.isNull(),
        turn_number.alias("number"),
        role.alias("role"),
        text.alias("text"),
    )
    conversations = turns.select(conv_id.alias("talk"), turn.alias("turn"))
    conversations = conversations.groupBy("talk").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        rendered = template.render(
            template.escape(turn["role"]), template.escape(turn["text"])
        )
        return struct(
            (turn["role"] == assistant_role).alias("is_reply"),
            rendered.alias("rendered"),
        )

    conversations = _split_long_conversations(conversations).withColumn(
        "turns", transform("turns", render_turn)
    )
    examples = conversations.withColumn(
        "n_turns", explode(sequence("first", size("turns")))
    )
    last_turn = element_at("turns", col("n_turns"))
    is_last = col("n_turns") == col("total")
    reply = split_part(last_turn["rendered"], lit(template.text_start), lit(2))
    examples = examples.where(
        last_turn["is_reply"] | (is_last & lit(keep_unanswered))
    ).select(
        "talk",
        "n_turns",
        array_join(F.slice("turns.rendered", 1, col("n_turns")), "").alias("formatted"),
        when(last_turn["is_reply"], F.length(reply))
        .otherwise(len(template.turn_end))
        .alias("tail"),
        is_last.alias("is_last"),
    )
    length = F.length("formatted").cast("bigint")
    return examples.select(
        col("talk").alias(columns[0]),
        col("n_turns").cast("bigint"),
        "formatted",
        (length - col("tail")).alias("loss_start"),
        (length - len(template.turn_end)).alias("loss_end"),
        "is_last",
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract the unescaped text covered by the loss mask of an ``expand_replies`` row."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substr("formatted", start + 1, end - start))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from the examples for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from the
    example containing the final turn. ``loss_chars`` and ``loss_sha256`` cover the trainable texts
    in order, and ``formatted_chars`` is the total length of all examples.
    """
    turns = col("turns")
    lines = transform(turns, lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parsed_df = examples.withColumn(
        "turns", when(col("is_last"), template.parse("formatted"))
    )
    parsed_df = parsed_df.select(
        column(examples.columns[0]),
        array_size(turns).cast("bigint").alias("parsed_turns"),
        sha2(array_join(lines, ""), 256).alias("digest"),
        struct("n_turns", trainable_text(template).alias("text")).alias("reply"),
        F.length("formatted").alias("length"),
    )
    conversations = parsed_df.groupBy(column(examples.columns[0])).agg(
        F.max("parsed_turns").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("length").alias("formatted_chars"),
    )
    return conversations.select(
        column(examples.columns[0]),
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Repartition long conversations as one row per chunk, with all turns up to the chunk's end."""
    conversations = conversations.withColumns({"total": size("turns"), "first": lit(1)})
    is_long = col("total") > TURNS_PER_CHUNK
    chunk_starts = explode(sequence(lit(1), "total", lit(TURNS_PER_CHUNK)))
    chunks = conversations.where(is_long).withColumn("first", chunk_starts)
    chunks = chunks.withColumn(
        "turns", F.slice("turns", 1, col("first") + TURNS_PER_CHUNK - 1)
    )
    return conversations.where(~is_long).unionByName(
        chunks.repartition("talk", "first")
    )


def _literal(text: str) -> str:
    """Build a Java regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)
