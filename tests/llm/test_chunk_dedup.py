import numpy as np

from devicetrail.llm.chunk_dedup import (
    GEAR_TABLE,
    GEAR_SHIFT,
    chunk_texts,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def collect_chunks(spark, texts: list[str]) -> list[list[bytes]]:
    chunks = [[] for _ in texts]
    for doc_id, start, length, _ in sorted(
        chunk_texts(make_documents_df(spark, texts)).collect()
    ):
        chunks[doc_id].append(texts[doc_id].encode()[start : start + length])
    return chunks


def test_vectorized_gear_hash_matches_rolling_hash():
    data = random_text(0, 40).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_reconstruct_text_without_splitting_characters(spark):
    texts = [
        "",
        "a",
        random_text(1, 5),
        random_text(2, 2_000),
        "語" * 1_000,
        "a" + "😀" * 500,
    ]
    for text, chunks in zip(texts, collect_chunks(spark, texts), strict=True):
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert all(0 < len(chunk) < 260 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks(spark):
    text = random_text(3, 1_000)
    original, edited, duplicate = collect_chunks(
        spark, [text, f"{text[:3_000]}!{text[3_000:]}", text]
    )
    assert len(original) > 150
    assert len(set(original) - set(edited)) <= 3
    assert duplicate == original


def test_removes_duplicate_chunks_and_keeps_first_occurrence(spark):
    passage = random_text("passage", 51)
    duplicate = random_text("copy", 200)
    phrase = random_text("phrase", 10)
    passage_docs = {
        i: f"{random_text(i, 20 + i)} {passage} {random_text(-i, 30)}"
        for i in range(10, 40)
    }
    clean_docs = {
        i: f"{random_text(i, 50)} {phrase} {random_text(-i, 50)}" for i in range(40, 50)
    }
    edge_case_docs = {
        0: None,
        1: "",
        2: duplicate,
        3: duplicate,
        4: random_text(4, 60_000),
        5: " ".join([random_text(5, 80)] * 2),
    }
    texts = edge_case_docs | passage_docs | clean_docs
    rows = collect_by_id(
        remove_repeated_chunks(with_edge_case_rows(make_documents_df(spark, texts)))
    )

    assert rows.keys() == texts.keys()
    assert {doc_id for doc_id, row in rows.items() if row.spans} == {
        3,
        5,
        *passage_docs,
    } - {10}
    assert {doc_id for doc_id, row in rows.items() if row.n_repeated} == {
        2,
        3,
        5,
        *passage_docs,
    }
    assert (rows[0].text, rows[2].text, rows[3].text) == ("", duplicate, "")
    assert sum(passage[150:250] in row.text for row in rows.values()) == 1
    for doc_id, row in rows.items():
        data = bytearray((texts[doc_id] or "").encode())
        assert row.n_bytes == len(data)
        for start, end in reversed(row.spans):
            del data[start:end]
        assert row.text == data.decode()


def test_heavily_duplicated_passage_is_kept_once(spark_at_scale):
    texts = [f"{i} {random_text('hot', 60)}" for i in range(2_500)]
    result_df = remove_repeated_chunks(make_documents_df(spark_at_scale, texts))
    assert [row.doc_id for row in result_df.filter("size(spans) = 0").collect()] == [0]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []
