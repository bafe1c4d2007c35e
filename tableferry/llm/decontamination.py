"""Finding benchmark text in a corpus with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, explode, lit

from tableferry.functions.paths import column
from tableferry.llm.support.storage import share, stored
from tableferry.llm.support.texts import text_function
from tableferry.session import unique_name

# An automaton takes about forty bytes of memory for each byte of its patterns.
AUTOMATON_BYTES = 4 * 2**20

# A word is a run of ASCII letters, digits and any characters beyond ASCII.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORDS_ONLY = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPAN = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
_FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
    ]
)
_FINDINGS_TYPE = """struct<n_words: bigint, item_ids: array<string>,
    spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"""


class Benchmark:
    """Test items, whose windows of ``window`` consecutive words are sought in documents.

    Each of ``text_columns``, such as a question and its answer, is lower-cased and split into
    words by itself. One of fewer words is a single window, and one that is null or has no words
    matches nothing. Repeated items count once; an item without an id is found but not listed.

    Windows go into one automaton, and a document is scanned once. No automaton is built from much
    more than ``automaton_bytes`` of windows, which bounds the broadcast: a larger benchmark is read
    in parts, each of which costs a pass over the corpus and adds to the same findings.
    """

    def __init__(
        self,
        items: DataFrame,
        window: int = 10,
        id_column: str = "item_id",
        text_columns: Sequence[str] = ("text",),
        automaton_bytes: int = AUTOMATON_BYTES,
    ):
        texts = explode(array(*(column(name).cast("binary") for name in text_columns)))
        self._items = items.select(column(id_column).cast("string"), texts)
        self._window = window
        self._automaton_bytes = automaton_bytes

    def find_in(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Every row with ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

        A word is hit if it lies inside any occurrence of a window. ``item_ids`` are sorted as
        strings. A span is a run of hit words, given by word numbers and by code points of the
        original text, from zero and with the end excluded. A null or empty text has no words.
        Rows are judged one by one. Their columns pass through, unless named like the new ones.
        """
        name = unique_name("findings")
        spans = col(name)["spans"]
        n_hit = aggregate(spans, lit(0).cast("bigint"), _add_words)
        added = {
            "n_words": col(name)["n_words"],
            "n_hit": n_hit,
            "item_ids": col(name)["item_ids"],
            "spans": spans,
            "contaminated": F.size(spans) > 0,
        }
        return self._scan(docs, text_column, name).withColumns(added).drop(name)

    def drop_contaminated(
        self, docs: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """The rows in which no window occurs, with all their columns as they were."""
        name = unique_name("findings")
        return (
            self._scan(docs, text_column, name)
            .where(F.size(f"{name}.spans") == 0)
            .drop(name)
        )

    def _scan(self, docs: DataFrame, text_column: str, into: str) -> DataFrame:
        text = column(text_column).cast("binary")
        for part, automaton in enumerate(self._automata()):
            scan = _scanner(share(docs.sparkSession, automaton))
            if part == 0:
                docs = docs.withColumn(into, scan(text))
            else:
                docs = stored(docs, "scanned").withColumn(into, scan(text, into))
        return docs

    def _automata(self) -> Iterator[ahocorasick.Automaton]:
        """At least one automaton, and together they have every window."""
        owners, size = defaultdict(set), 0
        for item_id, text in self._items.toLocalIterator():
            words = _words(text)
            for first in range(max(len(words) - self._window + 1, min(len(words), 1))):
                if size >= self._automaton_bytes:
                    yield _automaton(owners)
                    owners, size = defaultdict(set), 0
                pattern = _spaced(words[first : first + self._window])
                owners[pattern].add(item_id)
                size += len(pattern)
        yield _automaton(owners)


def _add_words(total: Column, span: Column) -> Column:
    return total + span["end_word"] - span["first_word"]


def _words(text: bytes | None) -> list[bytes]:
    return bytes(text or b"").translate(_WORDS_ONLY).split()


def _spaced(words: list[bytes]) -> str:
    """Words between single blanks, so that only whole words match, with a character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _automaton(owners: dict[str, set]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in owners.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scanner(automaton: Broadcast) -> Callable[..., Column]:
    """A column function of a text and, from the second automaton on, the findings so far."""

    def scan(texts: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
        before = [None] * len(texts) if earlier is None else earlier.to_pylist()
        pairs = zip(texts.to_pylist(), before, strict=True)
        return pa.array(
            [_findings(automaton.value, *pair) for pair in pairs], _FINDINGS
        )

    return text_function(scan, _FINDINGS_TYPE)


def _findings(
    automaton: ahocorasick.Automaton, text: bytes | None, earlier: dict | None
) -> dict:
    words = _words(text)
    spaced, runs, owners = _spaced(words), [], set()
    passed = end_word = 0
    for last, (length, item_ids) in automaton.iter(spaced) if len(automaton) else ():
        end_word = end_word + spaced.count(" ", passed, last)
        passed = last
        runs.append((end_word - length, end_word))
        owners.add(item_ids)
    if earlier:
        runs += [(span["first_word"], span["end_word"]) for span in earlier["spans"]]
        owners.add(frozenset(earlier["item_ids"]))
    spans = _in_original(_merged(runs), text) if runs else []
    return {
        "n_words": len(words),
        "item_ids": sorted(set().union(*owners)),
        "spans": spans,
    }


def _merged(runs: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for first, end in sorted(runs):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return merged


def _in_original(runs: list[list[int]], text: bytes) -> list[tuple[int, int, int, int]]:
    places = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return [(first, end, places[first][0], places[end - 1][1]) for first, end in runs]
