import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from styledrift.llm.arrays import Words, split_batches
from styledrift.llm.scratch import materialize_result, scratch_tables
from styledrift.sources.filesystem import is_file
from tests.llm import brute_force


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \n\taaab\x00é𝄞", max_size=40), max_size=6))
def test_hashes_and_symbols_map_one_to_one_to_words(texts):
    words = Words.split(pa.array(["sliced off", *texts]).slice(1))
    expected = [word for text in texts for word in brute_force.words(text)]
    positions = np.arange(len(expected))
    assert words.phrases(positions, positions + 1).to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [
        len(brute_force.words(text)) for text in texts
    ]
    for codes in (words.hashes().tolist(), words.symbols().tolist()):
        assert len(set(zip(codes, expected))) == len(set(codes)) == len(set(expected))


def test_split_batches_limits_size_without_splitting_rows():
    texts = ["x" * length for length in (0, 4, 4, 4, 50, 0, 3, 3, 3, 3, 3)]
    slices = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], max_size=10)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(rows[:-1])) <= 10 for rows in slices)


def test_scratch_tables_are_deleted_on_exit_but_materialized_results_persist(spark):
    with scratch_tables(spark, "test") as store:
        scratch_df = store(spark.range(3, numPartitions=1))
        materialized_df = materialize_result(scratch_df, "test")
    assert not is_file(spark, scratch_df.inputFiles()[0])
    assert (
        materialized_df.count() == 3
        and spark.conf.get("spark.checkpoint.dir") in materialized_df.inputFiles()[0]
    )
