"""Queries that count and search the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.jobs import counting
from tallyrank.operators.text import (
    contrasts,
    counts,
    files,
    pairs,
    sketches,
    vocabulary,
    word_graph,
)
from tallyrank.operators.text.lines import split_uploads
from tallyrank.plans import inputs
from tallyrank.sources.scratch import make_scratch_path
from tallyrank.sources.tables import read_text_table, write_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word and write the sorted counts."""
    return counting.count_words(
        inputs.corpus(spark, data_dir), make_scratch_path(spark, "word_count")
    )


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every bigram and write the sorted counts."""
    output_path = make_scratch_path(spark, "word_pair_count")
    return counting.count_word_pairs(inputs.corpus(spark, data_dir), output_path)


def vocabulary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of watchlist tokens and write the sorted counts."""
    watchlist = inputs.load_vocabularies(spark, data_dir, "watchlist")
    output_path = make_scratch_path(spark, "vocabulary_count")
    return counting.count_vocabulary(
        inputs.corpus(spark, data_dir), watchlist, output_path
    )


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each weekly batch of the corpus into the stored word counts."""
    store = counting.WeeklyWordCounts(
        spark, make_scratch_path(spark, "weekly_word_counts")
    )
    return store.merge_deliveries(inputs.corpus(spark, data_dir))


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the most likely spelling correction for each rare term."""
    output_path = make_scratch_path(spark, "corrections")
    return counting.correct_spelling(inputs.corpus(spark, data_dir), output_path)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the uploaded texts into lines with line numbers and byte offsets."""
    return split_uploads(read_text_table(spark, data_dir, "text_uploads"))


def read_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vocabulary files into sets of literal entries."""
    return vocabulary.vocabulary_entries(inputs.load_vocabularies(spark, data_dir))


def boundary_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and punctuation as separate tokens, splitting at word boundaries."""
    return counts.boundary_token_count(inputs.corpus(spark, data_dir))


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative corpus coverage."""
    return counts.word_frequency_ranks(
        counts.word_count(inputs.corpus(spark, data_dir))
    )


def folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words ignoring case and punctuation, with the most frequent spelling of each."""
    return counts.folded_word_count(inputs.corpus(spark, data_dir))


def word_ngram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring n-grams of three to five words."""
    return counts.word_ngram_count(inputs.corpus(spark, data_dir))


def document_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and bigrams per language in whole documents."""
    return counts.document_counts_by_language(
        read_text_table(spark, data_dir, "documents")
    )


def corpus_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, byte and word counts per file and join them to the file listing."""
    file_listing = inputs.corpus_files(spark, data_dir)
    return files.corpus_file_stats(inputs.corpus(spark, data_dir), file_listing)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an inverted index mapping each term to the files that contain it."""
    output_path = make_scratch_path(spark, "inverted_index")
    return counting.build_inverted_index(inputs.corpus(spark, data_dir), output_path)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms for each file by TF-IDF score."""
    return files.file_keywords(inputs.corpus(spark, data_dir))


def word_pairs_across_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams over whole files, including those that span line breaks."""
    return pairs.word_pairs_across_lines(inputs.corpus(spark, data_dir))


def pair_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: bigrams that occur more often than expected by chance."""
    return pairs.pair_collocations(
        pairs.pair_frequencies(inputs.corpus(spark, data_dir))
    )


def next_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most frequent next words for each word."""
    return pairs.next_word_table(pairs.pair_frequencies(inputs.corpus(spark, data_dir)))


def top_terms_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most frequent terms per genre, excluding stop words."""
    return contrasts.top_terms_per_genre(
        inputs.corpus(spark, data_dir),
        inputs.corpus_files(spark, data_dir),
        inputs.load_vocabularies(spark, data_dir, "stopwords"),
    )


def daily_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's words with the largest day-over-day increase in frequency."""
    return contrasts.daily_trending_words(inputs.corpus(spark, data_dir))


def compare_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term frequencies in the corpus with those in the articles."""
    articles = inputs.articles(spark, data_dir)
    return contrasts.compare_corpora(inputs.corpus(spark, data_dir), articles)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of all vocabularies in one pass, including those that never occur."""
    vocabulary_lines = inputs.load_vocabularies(spark, data_dir)
    return vocabulary.vocabulary_coverage(
        inputs.corpus(spark, data_dir), vocabulary_lines
    )


def phrase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each listed phrase."""
    phrases = inputs.load_vocabularies(spark, data_dir, "phrases")
    return vocabulary.phrase_count(inputs.corpus(spark, data_dir), phrases)


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of a glossary word with its surrounding tokens."""
    glossary = inputs.load_vocabularies(spark, data_dir, "glossary")
    return vocabulary.keyword_in_context(inputs.corpus(spark, data_dir), glossary)


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by running PageRank on the term co-occurrence graph."""
    stop_words = inputs.load_vocabularies(spark, data_dir, "stopwords")
    return word_graph.word_graph_rank(inputs.corpus(spark, data_dir), stop_words)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts, per genre and overall."""
    file_listing = inputs.corpus_files(spark, data_dir)
    return sketches.approx_distinct_counts(inputs.corpus(spark, data_dir), file_listing)


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams using approximate counts."""
    return sketches.approx_frequent_pairs(inputs.corpus(spark, data_dir))


def approx_vocabulary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a count-min sketch of the corpus and estimate all vocabulary counts from it."""
    sketch = sketches.build_token_sketch(inputs.corpus(spark, data_dir))
    stored_sketch = write_table(sketch, make_scratch_path(spark, "token_summary"))
    return sketches.estimate_vocabulary_counts(
        stored_sketch, inputs.load_vocabularies(spark, data_dir)
    )
