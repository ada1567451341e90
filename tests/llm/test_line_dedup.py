import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, make_document_rows, sentence
from tests.support import assert_same_rows, stop_before_writing, collect_sorted_tuples
from trendloom.llm.line_dedup import hash_lines, remove_frequent_lines, remove_lines
from trendloom.llm.line_runs import LineFrequencyIndex


def reference_line_dedup(rows: list[tuple], min_docs: int) -> list[tuple]:
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text, *_ in rows}
    doc_freq = Counter(
        key for lines in doc_lines.values() for key in set(map(normalize, lines)) if key
    )
    results = []
    for doc_id, *_ in rows:
        kept_lines = [
            line for line in doc_lines[doc_id] if doc_freq[normalize(line)] < min_docs
        ]
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines[doc_id]),
                len(doc_lines[doc_id]) - len(kept_lines),
            )
        )
    return results


@pytest.mark.parametrize("n_batches", [1, 5])
def test_line_dedup_matches_reference(documents, as_if_large, n_batches):
    rng = random.Random(8)
    shared_lines = [sentence(rng) for _ in range(40)] + [
        "",
        "  ",
        "Menu",
        " MENU\r",
        "\x0bmenu",
    ] * 8
    texts = [
        "\n".join([sentence(rng), *rng.choices(shared_lines, k=5)]) for _ in range(60)
    ]
    texts += [
        "É",
        "É",
        "é",
        "é",
        "menu",
        "own\n" * 50,
        "menu\nkept\n" * 5_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = make_document_rows(texts)
    rows += rows[60:64]
    cleaned = remove_frequent_lines(documents(rows), min_docs=4, n_batches=n_batches)
    assert_same_rows(cleaned, reference_line_dedup(rows, 4))


def test_empty_input_returns_no_rows(documents):
    assert remove_frequent_lines(documents([]), n_batches=2).isEmpty()


def test_index_counts_survive_interruption_replay_and_compaction(
    spark, documents, tmp_path
):
    def open_index():
        return LineFrequencyIndex(spark, f"{tmp_path}/index", min_docs=3, fan_in=2)

    batch_texts = [
        ["hot\nslow", "hot", "hot"],
        ["hot\nslow\nonce"],
        ["hot\ntwice"],
        ["slow\ntwice"],
    ]
    batches = [
        documents(make_document_rows(texts, 100 * n))
        for n, texts in enumerate(batch_texts)
    ]
    assert open_index().frequent().isEmpty()
    with stop_before_writing("index"), pytest.raises(InterruptedError):
        open_index().add(hash_lines(batches[2]), 0)
    levels = []
    for batch_id in (0, 1, 2, 2, 3):
        open_index().add(hash_lines(batches[batch_id]), batch_id)
        levels.append(sorted(open_index().levels.values()))
    assert levels == [[0], [1], [0, 1], [0, 1], [2]]

    # "hot" reached min_docs in the first batch, so later batches did not store it again.
    assert collect_sorted_tuples(open_index().frequent().select("n_docs")) == [
        (3,),
        (3,),
    ]
    cleaned = remove_lines(batches[3], hash_lines(batches[3]), open_index().frequent())
    assert cleaned.first().text == "twice"
    for part_file in tmp_path.glob("index/**/*.parquet"):
        assert pq.read_table(part_file).sort_by("high") == pq.read_table(part_file)
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="min_docs=3"):
        LineFrequencyIndex(spark, f"{tmp_path}/index", min_docs=4)


def test_runs_merge_without_shuffle(spark, documents, tmp_path, capsys):
    index = LineFrequencyIndex(spark, str(tmp_path), min_docs=2)
    for batch_id in (0, 1):
        index.add(
            hash_lines(documents(make_document_rows(["line"], batch_id))), batch_id
        )
    frequent = index.frequent()
    assert len(frequent.collect()) == 1
    frequent.explain()
    assert not re.search("Exchange", capsys.readouterr().out)
