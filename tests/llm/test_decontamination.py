import itertools
import random

import pytest

from devicetrail.llm.decontamination import (
    OverlapSettings,
    benchmark_overlaps,
    flag_contaminated,
)
from tests.llm.samples import (
    make_documents_df,
    replace_words,
    random_text,
    with_edge_case_rows,
)


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(text: str, items: list[str]) -> tuple[bool, int, int]:
    doc_words = text.split()
    matched_items = set()
    covered_positions = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        for doc_start, item_start in itertools.product(
            range(len(doc_words) - 12), range(len(item_words) - 12)
        ):
            if (
                sum(
                    doc_words[doc_start + i] != item_words[item_start + i]
                    for i in range(13)
                )
                <= 3
            ):
                matched_items.add(item_id)
                covered_positions.update(range(doc_start, doc_start + 13))
    return bool(matched_items), len(matched_items), len(covered_positions)


def test_overlap_tolerates_any_three_substitutions_but_not_four(spark):
    item = random_text("item", 13)
    edits = [
        *itertools.combinations(range(13), 3),
        *itertools.combinations(range(13), 4),
    ]
    texts = [
        f"{random_text(positions, 3)} {replace_words(item, *positions)} {random_text(positions[::-1], 3)}"
        for positions in edits
    ]
    overlaps_df = benchmark_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(7, item)])
    )
    expected = [
        (doc_id, 7, 3, 16, 0, 3)
        for doc_id, positions in enumerate(edits)
        if len(positions) == 3
    ]
    assert sorted(map(tuple, overlaps_df.collect())) == expected


def test_partial_and_edited_quotes_match_brute_force(spark_at_scale):
    rng = random.Random(0)
    items = [random_text(("item", i), 40) for i in range(3)]

    def make_edited_quote(seed):
        start = rng.randrange(25)
        words = replace_words(
            rng.choice(items), *rng.sample(range(40), 14), seed=seed
        ).split()
        return " ".join(words[start : start + rng.randint(10, 40)])

    texts = [
        f"{make_edited_quote(i)} {random_text(i, i % 7)} {make_edited_quote(-i)}"
        for i in range(60)
    ]
    result_df = flag_contaminated(
        make_documents_df(spark_at_scale, texts),
        make_benchmark_df(spark_at_scale, list(enumerate(items))),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert {row[1] for row in expected} == {True, False}
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_texts_and_rows(spark):
    item = random_text(1, 20)
    short_item = random_text(2, 9)
    too_short_item = random_text(3, 7)
    null_id_item = random_text(4, 15)
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, too_short_item),
        (None, null_id_item),
        (5, None),
        (6, ""),
    ]
    expected = {
        None: (0, 0),
        "": (0, 0),
        item.upper().replace(" ", ",\n"): (1, 20),
        f"{random_text(9, 60_000)} {item} and again {item}": (1, 40),
        " ".join(item.split()[:9]): (0, 0),
        " ".join(item.split()[9:]): (0, 0),
        f"{short_item} {null_id_item}": (2, 24),
        f"{replace_words(short_item, 8)} {random_text(8, 20)} {too_short_item}": (0, 0),
    }
    docs_df = with_edge_case_rows(make_documents_df(spark, list(expected)))
    result_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, items).selectExpr("*", "1 AS doc_id")
    )
    assert [tuple(row[2:]) for row in sorted(result_df.collect())] == list(
        expected.values()
    )


def test_empty_tables(spark):
    text = random_text(0, 20)
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(0, text)])
        ).collect()
        == []
    )
    result_df = flag_contaminated(
        make_documents_df(spark, [text]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(0, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask matches"):
        OverlapSettings(masks=("111111",))
