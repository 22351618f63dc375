"""Tests for local alignment scoring and detection of exact and edited copies of benchmark items."""

from __future__ import annotations

import tracemalloc
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linehouse.llm import queries
from linehouse.llm.alignment import WordSpans, find_best_alignments
from linehouse.llm.decontamination import (
    MatchConfig,
    _BenchmarkIndex,
    drop_contaminated,
    find_leaks,
)
from linehouse.session import get_shared_dir
from tests.building import collect_multiset, collect_dicts
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def collect_leaked_item_ids(docs, items, **options) -> list[list]:
    return collect_by_doc_id(find_leaks(docs, items, **options), "leaks.item_id")


def test_batched_alignments_match_reference_smith_waterman():
    rng = np.random.default_rng(0)
    tokens = rng.integers(2, 7, 500).astype(np.uint64)
    items, passages = (
        WordSpans(tokens, rng.integers(0, 400, 150), rng.integers(1, size, 150))
        for size in (20, 60)
    )
    for pair_idx, (score, start, end) in enumerate(
        find_best_alignments(items, passages).T
    ):
        item, passage = (
            tokens[spans.starts[pair_idx] :][: spans.sizes[pair_idx]]
            for spans in (items, passages)
        )
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
        assert end <= len(passage)


def test_exact_edited_and_partial_copies_are_scored_and_located(spark):
    rng = Random(1)
    item = words(rng, 40, "south")
    prefix = words(rng, 300)
    suffix = words(rng, 200)
    passages = [
        [f"“{word.upper()}”," for word in item],
        ["changed" if i % 4 == 0 else word for i, word in enumerate(item)],
        [*item[:10], "three", "more", "words", *item[10:25], *item[27:]],
        item[5:18],
        item[5:17],
        rng.sample(item, 40),
    ]
    docs = make_numbered_documents(
        spark, [" ".join([*prefix, *passage, *suffix]) for passage in passages]
    )
    items = make_benchmark(spark, [(7, " ".join(item))])
    actual = [
        [tuple(leak.values()) for leak in leaks]
        for leaks in collect_by_doc_id(find_leaks(docs, items), "leaks")
    ]
    expected_leaks = [(80, 300, 340), (51, 301, 340), (71, 300, 341), (26, 300, 313)]
    assert actual == [
        [(7, score, score / 80, start, end)] for score, start, end in expected_leaks
    ] + [[], []]
    assert set(collect_multiset(drop_contaminated(docs, items), "doc_id")) == {4, 5}


def test_detects_frequent_full_and_partial_leaks_but_ignores_short_common_phrases(
    spark,
):
    rng = Random(2)
    phrase, frequent_item, question = (
        " ".join(words(rng, count, "south")) for count in (15, 30, 30)
    )
    texts = [
        f"{generate_prose(rng, 50)} {suffix}"
        for suffix in [frequent_item] * 30 + [phrase] * 30 + [f"{phrase} {question}"]
    ]
    texts += [
        " ".join([generate_prose(rng, 50), *phrase.split()[:12]]) for _ in range(30)
    ]
    items = make_benchmark(spark, [(1, frequent_item), (2, f"{phrase} {question}")])
    assert (
        collect_leaked_item_ids(make_numbered_documents(spark, texts), items)
        == [[1]] * 30 + [[2]] * 31 + [[]] * 30
    )


@pytest.mark.parametrize("n_copies", [1, 1000])
def test_edited_copy_detection_is_independent_of_frequency(spark, n_copies):
    rng = Random(5)
    item = words(rng, 40, "south")
    # The edits are synthetic.
    edited_item = ["changed" if i % 5 == 2 else word for i, word in enumerate(item)]
    starts = [i % 50 for i in range(n_copies)]
    docs = make_numbered_documents(
        spark, [" ".join(words(rng, start) + edited_item) for start in starts]
    )
    actual = collect_by_doc_id(
        find_leaks(docs, make_benchmark(spark, [(7, " ".join(item))])), "leaks"
    )
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == [
        [(7, 56, 0.7, n, n + 40)] for n in starts
    ]


def test_detects_cjk_items_and_copies_without_shared_trigrams(spark):
    # The questions and their edits are synthetic.
    item = words(Random(6), 40, "south")
    chinese = "小河边的第三座磨坊每天能磨多少面粉？"
    japanese = "あおいねこはどこですか"
    edited_texts = [
        " ".join(word if i % n else "changed" for i, word in enumerate(item))
        for n in (3, 2)
    ]
    texts = [
        *edited_texts,
        f"请问{chinese}",
        chinese.replace("三", "五"),
        f"さて{japanese}ときいた",
        "小河边没有磨坊",
    ]
    items = make_benchmark(spark, enumerate([" ".join(item), chinese, japanese]))
    assert collect_leaked_item_ids(make_numbered_documents(spark, texts), items) == [
        [0],
        [],
        [1],
        [1],
        [2],
        [],
    ]


@pytest.mark.parametrize("n_letters", [3, 8, 26])
def test_seeded_search_matches_brute_force_alignment(n_letters):
    rng = Random(n_letters)
    letters = "abcdefghijklmnopqrstuvwxyz"[:n_letters]
    items = [rng.choices(letters, k=size) for size in (1, 2, 3, 9, 14, 20, 30, 60)]

    def apply_random_edits(item: list[str], edit_rate: float) -> list[str]:
        parts = (
            (
                [word]
                if rng.random() > edit_rate
                else rng.choices(letters, k=rng.randint(0, 3))
            )
            for word in item
        )
        return [
            *rng.choices(letters, k=rng.randint(0, 9)),
            *(word for part in parts for word in part),
        ]

    texts = [
        apply_random_edits(item, edit_rate)
        for item in items
        for edit_rate in (0, 0.1, 0.2, 0.3, 0.4, 0.5)
    ]
    texts += [
        [],
        items[-1][::2],
        [token for word in items[-2] for token in (word, "added")],
    ]
    index = _BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        MatchConfig(),
    )
    min_scores = MatchConfig().required_scores(np.array(list(map(len, items))))
    for text, leaks in zip(
        texts, index.leaks(pa.array(map(" ".join, texts))).to_pylist()
    ):
        scores = [reference_alignment_score(item, text) for item in items]
        expected = {
            item_id: score
            for item_id, score in enumerate(scores)
            if score >= min_scores[item_id]
        }
        assert {leak["item_id"]: leak["score"] for leak in leaks} == expected


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_handles_edge_case_items_in_single_and_multiple_blocks(spark, block_bytes):
    rng = Random(3)
    first, second, third = (generate_prose(rng, 20, "east") for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, third),
        (4, "two words"),
        (5, None),
        (6, "?"),
    ]
    docs = make_numbered_documents(
        spark,
        [
            f"{third} {first} {first}",
            second,
            "two words",
            f"{generate_prose(rng, 150_000)} {third}",
        ],
    )
    assert collect_leaked_item_ids(
        docs, make_benchmark(spark, items), block_bytes=block_bytes
    ) == [[1, 2, 3], [None], [4], [3]]


def test_multiple_blocks_preserve_edge_case_rows_without_materializing_texts(spark):
    rows, rng = make_edge_case_rows(), Random(4)
    leaked_texts = [row["text"] for row in rows if row.get("doc_id", 0) in (None, 30)]
    items = make_benchmark(
        spark,
        enumerate(
            [*leaked_texts, *(generate_prose(rng, 40, "east") for _ in range(3))]
        ),
    )
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumnRenamed(
        "RANGE", "earlier"
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    result = drop_contaminated(docs, items, block_bytes=1200).toArrow()
    assert result.column_names == docs.columns
    assert result.to_pylist() == [
        row for row in docs.toArrow().to_pylist() if row["text"] not in leaked_texts
    ]
    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("part-*")) - existing_files
        )
        < 100_000
    )


@pytest.mark.parametrize(
    ("items", "text"),
    [
        (
            [f"which of these is true of q{n} r{n}" for n in range(300)],
            "which of these is true of q7 r7 " * 3000,
        ),
        (["ha " * 300] * 8, "ha " * 20_000),
    ],
    ids=["one template", "one word"],
)
def test_memory_is_bounded_with_millions_of_seed_hits_in_one_text(items, text):
    index = _BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchConfig()
    )
    tracemalloc.start()
    actual = index.leaks(pa.array([items[-1], "", text])).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = [
        {item_id for item_id, item in enumerate(items) if item in doc_text}
        for doc_text in (items[-1], "", text)
    ]
    assert [{leak["item_id"] for leak in leaks} for leaks in actual] == expected
    assert peak_bytes < 100 << 20


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_benchmark_without_words_yields_no_leaks(spark, items):
    assert collect_leaked_item_ids(
        make_numbered_documents(spark, ["some more words", None]),
        make_benchmark(spark, items),
    ) == [[], []]


def test_query_finds_all_verbatim_leaks_with_few_extra_matches(spark, sample_tables):
    docs, items = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "benchmark")
    )
    rows, items = collect_dicts(
        queries.benchmark_leaks(spark, sample_tables).join(docs, "doc_id")
    ), collect_dicts(items)
    verbatim_pairs = {
        (row["doc_id"], item["item_id"])
        for row in rows
        for item in items
        if item["text"] in row["text"]
    }
    detected_pairs = {
        (row["doc_id"], leak["item_id"]) for row in rows for leak in row["leaks"]
    }
    assert (
        verbatim_pairs
        and verbatim_pairs <= detected_pairs
        and len(detected_pairs) <= 1.2 * len(verbatim_pairs)
    )
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {
        doc_id for doc_id, _ in detected_pairs
    }
