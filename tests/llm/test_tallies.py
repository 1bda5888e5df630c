from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from devicetrail.llm import arrays, tallies
from devicetrail.llm.tables import store, stored_meanwhile


def test_counts_round_trip_through_serialization():
    keys = np.sort(
        np.append(
            arrays.deterministic_random_uint64(10_000),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    counts = (keys >> 32 | 1).astype(np.int64)
    chunks = tallies.serialize_counts(keys, counts)
    decoded_keys, decoded_counts = tallies.concat_counts(
        map(tallies.from_piece, chunks)
    )
    assert len(chunks) > 1
    assert (decoded_keys.tolist(), decoded_counts.tolist()) == (
        keys.tolist(),
        counts.tolist(),
    )


@pytest.mark.parametrize("most_keys", [1, 100, 10_000])
def test_partial_aggregation_preserves_counts(most_keys):
    chunks = (arrays.deterministic_random_uint64(900) % 70).reshape(9, -1)
    totals = Counter()
    partial_counts = (np.unique(chunk, return_counts=True) for chunk in chunks)
    for keys, counts in tallies.merge_counts(partial_counts, most_keys):
        totals.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    assert totals == Counter(chunks.ravel().tolist())


@pytest.mark.parametrize("count", [0, 1, 16, 17])
def test_distinct_small_values_whether_or_not_index_fits_in_spare_bits(count):
    values = np.resize(arrays.deterministic_random_uint64(7) >> 4, count)
    distinct, inverse_indices = arrays.distinct_small_values(values, 60)
    assert distinct.tolist() == sorted(set(values.tolist()))
    assert distinct[inverse_indices].tolist() == values.tolist()


def test_temporary_table_is_deleted_on_exit_and_derived_table_persists(spark):
    with stored_meanwhile(spark.range(5)) as temp_df:
        temp_files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        derived_df = store(temp_df)
        assert temp_files and all(path.exists() for path in temp_files)
    assert not any(path.exists() for path in temp_files) and derived_df.count() == 5
