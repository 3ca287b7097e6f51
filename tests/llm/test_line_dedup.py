import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import Ragged, mix_hash64
from lapsewatch.llm.edits import (
    blocking_keys,
    iter_deletion_hashes,
    within_edit_distance,
)
from lapsewatch.llm.line_dedup import LineMatchConfig, dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ordered,
    generate_random_words,
    split_words,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_line_dedup(rows, config):
    def is_duplicate(a, b):
        if (
            min(len(a), len(b)) < config.min_length
            or abs(len(a) - len(b)) > config.max_edits
        ):
            return a == b
        return edit_distance(a, b) <= config.max_edits

    seen, results = [], []
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = split_words(line) if config.unit == "word" else line
            if not split_words(line) or not any(
                is_duplicate(tokens, seen_tokens) for seen_tokens in seen
            ):
                retained_lines.append(line)
            if split_words(line):
                seen.append(tokens)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(2, 4), min_size=3, max_size=7)] * 2, st.integers(1, 2))
def test_sequences_share_deletion_hash_iff_within_edit_distance(a, b, max_edits):
    is_within_distance = edit_distance(a, b) <= max_edits
    a, b = (mix_hash64(np.array(tokens, np.uint64)) for tokens in (a, b))
    deletion_hashes = [
        set(np.concatenate([*iter_deletion_hashes(tokens, max_edits)]))
        for tokens in (a, b)
    ]
    keys = blocking_keys(
        Ragged(np.concatenate([a, b]), np.array([len(a), len(b)])), max_edits
    )
    assert (
        bool(deletion_hashes[0] & deletion_hashes[1])
        == within_edit_distance(a, b, max_edits)
        == is_within_distance
    )
    assert set(keys[0]) & set(keys[1]) or not is_within_distance


@pytest.mark.parametrize(
    "match",
    [LineMatchConfig(), LineMatchConfig(0), LineMatchConfig(2, "character", 12)],
    ids=str,
)
def test_line_dedup_matches_brute_force(spark, match):
    rng = random.Random(4)

    def generate_line():
        return " ".join(rng.choices("aé", k=rng.randrange(12))) + " " * rng.randrange(2)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 9)))
        for _ in range(70)
    ]
    rows = list(
        zip(rng.sample(range(-50, 50), 82), texts + EDGE_CASE_TEXTS * 2, strict=True)
    )
    expected = brute_force_line_dedup(rows, match)
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    assert ordered(dedup_lines(documents(spark, rows), match).collect()) == expected


def test_handles_long_lines_frequent_boilerplate_and_edge_case_rows(spark):
    words = generate_random_words(random.Random(5), 100_000)
    long_line = " ".join(words)
    edited_line = " ".join(words[:70_000] + words[70_001:])
    posts = [
        (n, f"this page was last changed on day {n}\nbody {n}") for n in range(10, 3000)
    ]
    rows = [
        (1, long_line),
        (2, edited_line),
        *[(3, "same\nsame\nearly")] * 2,
        (None, "early"),
        *posts,
    ]
    docs = documents(spark, rows).withColumns(
        {"lines": F.lit("x"), "N_REMOVED": F.lit("y")}
    )
    deduplicated = dedup_lines(docs)
    assert deduplicated.columns == ["doc_id", "text", "lines", "n_removed", "n_lines"]
    assert ordered(deduplicated.select("doc_id", "text").collect()) == [
        *[(None, "early"), (1, long_line), (2, ""), (3, "same"), (3, "same"), posts[0]],
        *[(n, f"body {n}") for n, _ in posts[1:]],
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
