"""Tests for benchmark decontamination."""

import re

import pytest

from tableferry.llm.decontamination import Benchmark
from tests.llm.corpus import (
    documents,
    lower,
    generate_words,
    get_shingles,
    text,
    add_conflicting_columns,
)
from tests.support import assert_rows, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value))


@pytest.mark.parametrize("automaton_bytes", [1_500, 2**22])
def test_hits_match_brute_force_ngram_search(automaton_bytes):
    question = generate_words(1, 30)
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:16])),
        (3, "Café 42?"),
        (4, "?!"),
    ]
    items += [(5, None), (3, "Café 42?"), (6, "go go")]
    texts = [
        f"{text(2, 50_000)} {'_'.join(question).upper().replace('É', 'é')}",
        ", ".join(question[4:15]) + " and " + " ".join(question[20:]),
        " ".join(question[:9]),
        "CAFé--42, café 421, decafé 42, CAFÉ 42",
        "go go go, stop, go",
        None,
        "",
    ]
    item_ngrams = [
        (item_id, ngram)
        for item_id, value in items
        for ngram in get_shingles(words_of(value), 10)
    ]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        matches = [
            (str(item_id), range(start, start + len(ngram)))
            for item_id, ngram in item_ngrams
            for start, first_word in enumerate(words)
            if first_word == ngram[0]
            and tuple(words[start : start + len(ngram)]) == ngram
        ]
        hit_positions = {position for _, span in matches for position in span}
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(dict(matches)),
                bool(hit_positions),
            )
        )

    benchmark = Benchmark(
        add_conflicting_columns(create_df(ITEMS_SCHEMA, *items)),
        automaton_bytes=automaton_bytes,
    )
    result = benchmark.find_in(documents(*texts))
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        *expected,
    )


def test_question_and_answer_spans_use_original_text_offsets():
    items = create_df(
        "item_id string, q string, a string", ("x", "Where is Köln?", "On the Rhine")
    )
    original = "🧭 …  WHERE,  is\nKöln -- well: on the RHINE."
    result = (
        Benchmark(items, text_columns=["q", "a"]).find_in(documents(original)).first()
    )
    assert [original[s.start : s.end] for s in result.spans] == [
        "WHERE,  is\nKöln",
        "on the RHINE",
    ]


def test_drop_contaminated_preserves_clean_rows_and_allows_null_item_id():
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    benchmark = Benchmark(create_df(ITEMS_SCHEMA, (None, "leak")))
    result = benchmark.drop_contaminated(
        documents(*clean_rows, (2, "a leak"), (None, "leak"))
    )
    assert_rows(result, *documents(*clean_rows).collect())


def test_handles_empty_benchmark_or_corpus():
    result = Benchmark(create_df(ITEMS_SCHEMA)).find_in(documents("a b"))
    assert_rows(result.select("n_words", "n_hit"), (2, 0))
    assert_rows(Benchmark(create_df(ITEMS_SCHEMA, (1, "a"))).find_in(documents()))
