import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.llm.documents import bounded_sample, deduplicate_by_key
from tallyrank.llm.tasks import map_texts, sum_over_partitions
from tallyrank.llm.words import Words, shingles
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, words_of

TEXTS = st.lists(st.none() | st.text("ab\0é😀 \n\v\xa0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenising_sliced_array_matches_per_text_split(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    actual = Words.between_spaces(sliced).spelled()
    assert actual == [[word.encode() for word in words_of(text)] for text in texts]


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None)
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    hashes = shingles(
        Words.between_spaces(pa.array(texts, pa.string())).hashes(), width
    )
    word_shingles = [
        tuple(words[start : start + width])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - width + 1, 1))
    ]
    pairs = set(zip(word_shingles, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(word_shingles)) == len(set(hashes.values.tolist()))
    assert list(hashes.distinct().sizes) == [
        len(set(hashes[i])) for i in range(len(texts))
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = [f"{'x' * i}y{'x' * (299 - i)}" for i in range(300)]
    assert len(set(Words.between_spaces(pa.array(variants)).hashes().values)) == 300


def test_normalisation_lowercases_and_strips_punctuation():
    (words,) = Words.normalised(pa.array(["“ÉTÉ”,\xa0a_b—ДА!! 語。x2"])).spelled()
    assert [word.decode() for word in words] == ["été", "a", "b", "да", "語", "x2"]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT string(unhex('61C2')) AS text")
    assert_rows(
        map_texts(invalid_df, lambda batch: batch.to_pydict(), "text string"), [("a�",)]
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    )
    deduplicated_df = deduplicate_by_key(documents_df, "doc_id").select(
        "doc_id", "text"
    )
    assert_rows(deduplicated_df, [(1, "a"), (2, "c"), (3, None)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = make_documents_df(
        spark, {doc_id: str(doc_id) for doc_id in range(50)}
    )
    ids_df = documents_df.select("doc_id")
    sample = bounded_sample(documents_df, ids_df, 7).collect()
    assert len(sample) == 7
    assert_rows(bounded_sample(documents_df, ids_df.repartition(5), 7), sample)


def test_arrays_are_summed_over_all_partitions(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    assert list(
        sum_over_partitions(spark.range(0, 100, 1, 11), count_and_sum, [2])
    ) == [100, 4950]
    assert list(sum_over_partitions(spark.range(0), count_and_sum, [2])) == [0, 0]
