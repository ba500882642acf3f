from itertools import groupby

import pyarrow as pa

from lapsewatch.llm import joins
from lapsewatch.llm.chunk_dedup import (
    GEAR,
    content_defined_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from lapsewatch.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)


def split_into_chunks(text) -> list[bytes]:
    texts = Texts.of(pa.array([text], pa.string()))
    chunks = content_defined_chunks(texts, reach=3)
    return [texts.data[start:end] for start, end in zip(chunks.starts, chunks.ends)]


def remove_duplicate_chunks(texts) -> list:
    seen, results = set(), []
    for text in texts:
        flagged = []
        for chunk in split_into_chunks(text):
            flagged.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_seen, b"".join(chunk for _, chunk in run))
            for is_seen, run in groupby(flagged, lambda x: x[0])
        ]
        deduplicated = b"".join(
            run for is_seen, run in runs if not is_seen or len(run) < 100
        )
        results.append(None if text is None else deduplicated.decode())
    return results


def test_gear_hash_matches_recurrence_and_resets_per_text():
    texts = [generate_text(0, 20), "", "ab", generate_text(1, 9)]
    expected = []
    for text in texts:
        rolling_hash = 0
        for byte in text.encode():
            rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) % 2**16
            expected.append(rolling_hash)
    assert gear_hashes(Texts.of(pa.array(texts))).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    head = generate_text(0, 300)
    tail = generate_text(1, 300)
    before = split_into_chunks(f"{head} {tail}")
    after = split_into_chunks(f"x {head} some new words {tail}")
    assert len(before) > 70
    assert len(set(before) - set(after)) <= 4


def test_matches_sequential_reference(spark):
    passage = generate_text("passage", 120)
    texts = [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 0.5, 30)}"
        for seed in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text('twice', 90)} and {generate_text('twice', 90)}",
        *[generate_text("long", 100_000)] * 2,
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.text for row in rows] == remove_duplicate_chunks(texts)
    assert rows[0].repeated_spans
    assert not rows[0].removed_spans
    assert rows[-1].text == ""


def test_deduplicates_fifty_word_passages_and_preserves_unique_text(spark):
    contexts = [
        (generate_text(f"head{i}", 40), generate_text(f"tail{i}", 40))
        for i in range(600)
    ]
    texts = [
        f"{head} {generate_text(i % 300, 51)} {tail}"
        for i, (head, tail) in enumerate(contexts)
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.text for row in rows[:300]] == texts[:300]
    assert all(row.removed_spans for row in rows[300:])
    assert all(
        row.text.startswith(head) and row.text.endswith(tail)
        for row, (head, tail) in zip(rows, contexts)
    )


def test_collapses_long_runs_of_repeated_word(spark):
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            documents(
                spark, [f"{generate_text(i, 20)} {'echo ' * 90}end" for i in range(2)]
            )
        )
    )
    assert all(
        row.text.startswith(generate_text(i, 20)) and row.text.count("echo") < 15
        for i, row in enumerate(rows)
    )


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    text = generate_text(0, 80)
    unique_text = generate_text(1, 80)
    docs_df = documents(
        spark, [text, text, text, text, text, unique_text], [None, 1, 1, 2, 2, 2]
    )
    rows = remove_repeated_passages(
        with_colliding_columns(docs_df).selectExpr("*", "-1 AS n_chars")
    ).sort("doc_id", "text")
    rows = rows.collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        *[(text, -1)] * 3,
        ("", 0),
        ("", 0),
        (unique_text, -1),
    ]
    assert colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
