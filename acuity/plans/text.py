"""Notes → cleaned text → admission documents → terms, vocabulary and TF-IDF.

Everything downstream of the cleaned notes is computed per note and per
(document, term): a document's tokens are the concatenation of its notes'
tokens (notes are joined with a space, which never forms a token), so term
counts are sums of per-note counts.  No job has to gather a whole document
into one row except ``admission_documents`` and ``note_tokens``, whose
output is the document itself, and topic models, which read the latter.  Note text from the whole admission is used
beside first-day scores, so text features can reflect the outcome; this is
kept on purpose and should be remembered when reading model results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acuity.functions import codebook as cb

#: Default stop words of the note cleaner: a short English list plus unit words.
DEFAULT_STOPWORDS = (
    "the", "and", "of", "to", "a", "in", "with", "for", "on", "is", "was", "were", "at", "by",
    "from", "no", "not", "this", "that", "as", "be", "has", "had", "will",
) + cb.EXTRA_STOPWORDS
#: Default second-pass stop words applied to document tokens.
DEFAULT_TOKEN_STOPWORDS = (
    "am", "an", "are", "been", "but", "did", "do", "he", "her", "his", "it", "its", "or", "she",
    "they", "we",
)
DOC_KEYS = ["subject_id", "hadm_id"]


def load_stopwords(spark, path: str, extra: Sequence[str] = cb.EXTRA_STOPWORDS) -> list[str]:
    """Stop words from a text file, its distinct lines as they stand, plus ``extra``.

    Tokens are lower-case, so a line with a capital removes nothing.  The list
    is small by nature and becomes a literal in the cleaning expression.
    """
    return sorted({r.value for r in spark.read.text(path).collect()} | set(extra))


def eligible_notes(notes: DataFrame) -> DataFrame:
    """Stored, not-in-error notes other than discharge summaries (notes from ``note_ingest``)."""
    ok = (F.col("storetime").isNotNull()
          & (F.col("iserror").isNull() | (F.col("iserror") == ""))
          & (F.col("category").isNull() | (F.col("category") != cb.DISCHARGE_SUMMARY)))
    return notes.where(ok).select("row_id", "subject_id", "hadm_id", "storetime", "category",
                                  "text_flat")


def _stop_filter(tokens: F.Column, stopwords: Sequence[str]) -> F.Column:
    stop = sorted(set(stopwords))
    return F.filter(tokens, lambda x: ~x.isin(stop))


def _letter_tokens(text: str) -> F.Column:
    """Lower-case letter runs of a note, split at single spaces."""
    letters = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[^a-zA-Z]", " ")
    no_marks = F.rtrim(F.regexp_replace(letters, "NEWLINE", " "))
    return F.split(F.lower(no_marks), " ")


def stop_word_report(eligible: DataFrame, stopwords: Sequence[str]) -> DataFrame:
    """How many notes and tokens each stop word is found in, before any word is removed."""
    words = eligible.sparkSession.createDataFrame([(w,) for w in sorted(set(stopwords))], "word string")
    found = (eligible.select("row_id", F.explode(_letter_tokens("text_flat")).alias("word"))
             .where(F.col("word").isin(sorted(set(stopwords))))
             .groupBy("word", "row_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("notes"), F.sum("n").alias("occurrences")))
    return words.join(found, "word", "left").na.fill(0, ["notes", "occurrences"])


def clean_notes(eligible: DataFrame, stopwords: Sequence[str] = DEFAULT_STOPWORDS,
                min_tokens: int = cb.MIN_NOTE_TOKENS) -> DataFrame:
    """Letters-only, lower-case, stop-word-free text; notes left with few tokens are blank.

    Runs of spaces leave empty tokens, which count toward the minimum and are
    kept (so they show as double spaces).
    """
    kept = _stop_filter(_letter_tokens("text_flat"), stopwords)
    clean = F.when(F.size(kept) > min_tokens, F.array_join(kept, " ")).otherwise(F.lit(""))
    return eligible.select("row_id", "subject_id", "hadm_id", "storetime", clean.alias("clean"))


def grouped_notes(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """Cleaned notes of patients that have a group, tagged with it."""
    return clean.join(groups.select("subject_id", "test"), "subject_id")


def admission_documents(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """One document per patient and admission: its cleaned notes in time order."""
    notes = grouped_notes(clean, groups)
    docs = notes.groupBy(*DOC_KEYS, "test").agg(
        F.sort_array(F.collect_list(F.struct("storetime", "row_id", "clean"))).alias("n"))
    return docs.select(*DOC_KEYS, "test",
                       F.array_join(F.transform("n", lambda x: x["clean"]), " ").alias("document"))


def tokenize(text: F.Column, stopwords: Sequence[str] = DEFAULT_TOKEN_STOPWORDS) -> F.Column:
    """Lower-case, split at non-word characters, drop empty pieces and stop words."""
    pieces = F.split(F.lower(text), "[^a-zA-Z0-9_]")
    return _stop_filter(F.filter(pieces, lambda x: x != ""), stopwords)


def note_tokens(documents: DataFrame,
                stopwords: Sequence[str] = DEFAULT_TOKEN_STOPWORDS) -> DataFrame:
    """Token list of each admission document after the second stop-word pass."""
    return documents.select(*DOC_KEYS, "test", tokenize(F.col("document"), stopwords)
                            .alias("tokens"))


def document_terms(clean: DataFrame, groups: DataFrame,
                   stopwords: Sequence[str] = DEFAULT_TOKEN_STOPWORDS) -> DataFrame:
    """Occurrences of each term per document, from per-note tokens (no document gathering)."""
    notes = grouped_notes(clean, groups)
    exploded = notes.select(*DOC_KEYS, "test",
                            F.explode(tokenize(F.col("clean"), stopwords)).alias("term"))
    return exploded.groupBy(*DOC_KEYS, "test", "term").agg(F.count(F.lit(1)).alias("count"))


def document_index(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per document (empty ones included): keys and group."""
    return grouped_notes(clean, groups).select(*DOC_KEYS, "test").distinct()


def corpus_terms(doc_terms: DataFrame) -> DataFrame:
    """Distinct training words with document frequency and total occurrences."""
    train = doc_terms.where(F.col("test") == cb.GROUP_TRAIN)
    return train.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("df"),
                                     F.sum("count").cast("bigint").alias("tf"))


def token_totals(tokens: DataFrame) -> DataFrame:
    """The same as ``corpus_terms``, from the tokens of whole documents: only sums by word are shuffled."""
    train = tokens.where(F.col("test") == cb.GROUP_TRAIN)
    counted = train.select(F.explode(F.array(
        F.struct("tokens", F.lit(0).alias("df"), F.lit(1).alias("tf")),
        F.struct(F.array_distinct("tokens").alias("tokens"), F.lit(1).alias("df"), F.lit(0).alias("tf")))).alias("c"))
    return (counted.select("c.*").select(F.explode("tokens").alias("term"), "df", "tf")
            .groupBy("term").agg(F.sum("df").alias("df"), F.sum("tf").alias("tf")))


def note_vocabulary(terms: DataFrame, min_df: int = cb.MIN_DOC_FREQ,
                    size: int = cb.VOCAB_SIZE) -> DataFrame:
    """Training terms in at least ``min_df`` documents, ranked by frequency, with an index.

    The ranking keeps at most ``size`` rows before numbering, so the final
    window sees a bounded table.
    """
    order = [F.col("tf").desc(), F.col("term").asc()]
    top = terms.where(F.col("df") >= min_df).orderBy(*order).limit(size)
    idx = F.row_number().over(Window.orderBy(*order)) - 1
    return top.select(idx.cast("int").alias("term_index"), "term", "df", "tf")


def term_counts(doc_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per document and vocabulary term, its number of occurrences.

    The vocabulary is bounded by its size parameter, so it is broadcast.
    """
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return doc_terms.join(vocab, "term").select(*DOC_KEYS, "test", "term_index",
                                                F.col("count").cast("bigint"))


def idf_weights(doc_index: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """ln((N + 1) / (df + 1)) per vocabulary term, N the number of training documents."""
    n = (doc_index.where(F.col("test") == cb.GROUP_TRAIN)
         .agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1)))
    v = vocabulary.withColumn("_k", F.lit(1))
    j = v.join(F.broadcast(n), "_k")
    idf = F.log((F.col("n") + 1).cast("double") / (F.col("df") + 1).cast("double"))
    return j.select("term_index", "term", idf.alias("idf"))


def tfidf_vectors(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Count × idf per document and vocabulary term (not normalised)."""
    w = F.broadcast(idf.select("term_index", "idf"))
    return counts.join(w, "term_index").select(
        *DOC_KEYS, "test", "term_index", (F.col("count") * F.col("idf")).alias("tfidf"))
