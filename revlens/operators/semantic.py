"""Ranking semantic-catalog columns against natural-language questions.

Relevance is TF-IDF cosine similarity over unigrams and bigrams, where the
corpus for a question is the question itself plus every column description of
its model. Because the question is part of the corpus, document frequencies
(and so every weight) change per question. Instead of refitting a vectorizer
per question, the scores are computed exactly with joins on the term:

* per model, N = columns + 1; a term's catalog document frequency is ``df``;
  ``w0`` is its idf at ``df`` and ``w1`` at ``df + 1`` (the question adds one);
* per description, ``base = sum((tf * w0)^2)`` once;
* per question, ``q2 = sum((tf_q * w1)^2)``, with ``df = 0`` for unseen terms;
* over shared terms, ``dot = sum(tf_q * tf_d * w1^2)`` and
  ``fix = sum(tf_d^2 * (w1^2 - w0^2))``;
* score = ``dot / sqrt(q2 * (base + fix))``, 0 when either vector is zero.

idf is ``ln((1 + N) / (1 + df)) + 1`` and vectors are L2-normalised, the usual
smoothed TF-IDF. Catalog-side frames are small and fixed in size; they are
computed once, checkpointed, and broadcast after a checked row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import reliable_checkpoint
from revlens.functions.versions import one_row_per_key

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Lower-case word tokens of two or more characters, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def terms(toks: Column) -> Column:
    """Unigrams followed by bigrams of consecutive tokens joined by one space."""
    bigrams = F.transform(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
                          lambda t, i: F.concat(toks[i], F.lit(" "), t))
    return F.concat(toks, bigrams)


def extract_columns(models: DataFrame) -> DataFrame:
    """One row per element of each model's column list, with 0-based position and the list length."""
    return models.select(
        "model_id", F.size("columns").alias("total_columns"),
        F.posexplode("columns").alias("position", "c")).select(
        "model_id", F.col("position").cast("int").alias("position"),
        F.col("c.name").alias("name"), F.col("c.description").alias("description"),
        F.col("c.data_type").alias("data_type"), F.col("c.verified_sql").alias("verified_sql"),
        F.col("total_columns").cast("int").alias("total_columns"))


def tokenize_questions(questions: DataFrame) -> DataFrame:
    return one_row_per_key(questions, ["question_id"]).select("question_id", tokens(F.col("question")).alias("tokens"))


def _idf(n: Column, df: Column) -> Column:
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + df)) + F.lit(1.0)


def catalog_weights(catalog: DataFrame) -> DataFrame:
    """Per (model, position, term): ``tf``, ``w0``, ``w1`` and the description's ``base`` norm.

    The frame depends only on the catalog, which is small and fixed, so it is
    materialised once with ``checkpoint()`` and shared by every question.
    The window for ``base`` spans one description's terms.
    """
    cat = catalog.select("model_id", "position", "description", "total_columns")
    n_docs = cat.groupBy("model_id").agg((F.max("total_columns") + 1).alias("n_docs"))
    desc_terms = (cat.select("model_id", "position", F.explode(terms(tokens(F.col("description")))).alias("term"))
                  .groupBy("model_id", "position", "term").agg(F.count("*").alias("tf")))
    doc_freq = desc_terms.groupBy("model_id", "term").agg(F.count("*").alias("df"))
    per_doc = Window.partitionBy("model_id", "position")
    weighted = (desc_terms.join(doc_freq, ["model_id", "term"]).join(n_docs, "model_id")
                .select("model_id", "position", "term", "tf", "n_docs",
                        _idf(F.col("n_docs"), F.col("df")).alias("w0"),
                        _idf(F.col("n_docs"), F.col("df") + 1).alias("w1")))
    return reliable_checkpoint(weighted.withColumn("base", F.sum((F.col("tf") * F.col("w0")) ** 2).over(per_doc)))


def model_questions(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each question of a model in the catalog once, with its tokens and the model's column count."""
    models = catalog.select("model_id", "total_columns").distinct()
    return (one_row_per_key(questions, ["question_id"])
            .select("question_id", "model_id", tokens(F.col("question")).alias("query_tokens"))
            .join(models, "model_id"))


def shared_term_scores(asked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score of each (question, column) pair with a term in common; all other pairs score 0.

    ``asked`` is ``model_questions`` output, ``catalog`` is ``extract_columns`` output.
    """
    weighted = catalog_weights(catalog)
    term_weights = weighted.select("model_id", "term", "w1").distinct()
    q_terms = (asked.select("question_id", "model_id", "total_columns", F.explode(terms(F.col("query_tokens"))).alias("term"))
               .groupBy("question_id", "model_id", "total_columns", "term").agg(F.count("*").alias("tf_q")))
    unseen = _idf(F.col("total_columns") + 1, F.lit(1))
    q_weighted = (q_terms.join(term_weights, ["model_id", "term"], "left")
                  .select("question_id", "model_id", "term", "tf_q", F.coalesce(F.col("w1"), unseen).alias("w1q")))
    q_norm = q_weighted.groupBy("question_id").agg(F.sum((F.col("tf_q") * F.col("w1q")) ** 2).alias("q2"))
    shared = (q_weighted.join(weighted.drop("n_docs"), ["model_id", "term"])
              .groupBy("question_id", "position").agg(
                  F.sum(F.col("tf_q") * F.col("tf") * F.col("w1") ** 2).alias("dot"),
                  F.sum(F.col("tf") ** 2 * (F.col("w1") ** 2 - F.col("w0") ** 2)).alias("fix"),
                  F.max("base").alias("base")))
    norm = F.sqrt(F.col("q2") * (F.col("base") + F.col("fix")))
    return shared.join(q_norm, "question_id").select(
        "question_id", "position", F.bround(F.col("dot") / norm, 4).alias("match_score"))


def score_relevance(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score of every (question, column of its model); zeros included.

    Questions with no model in the catalog are dropped. Returns question_id,
    model_id, position and match_score.
    """
    asked = model_questions(questions, catalog)
    pairs = asked.select("question_id", "model_id").join(catalog.select("model_id", "position"), "model_id")
    return pairs.join(shared_term_scores(asked, catalog), ["question_id", "position"], "left").select(
        "question_id", "model_id", "position", F.coalesce(F.col("match_score"), F.lit(0.0)).alias("match_score"))


def match_columns(questions: DataFrame, catalog: DataFrame, top_k: int = 10) -> DataFrame:
    """The best ``top_k`` columns per question (score descending, then catalog position).

    Columns that share no term score 0 and rank by position, so only the model's
    first ``top_k`` can be among the best. Each question therefore ranks the
    columns it shares a term with, padded with those; both lists are bounded by
    the model, and columns are joined to the catalog only once ranked.
    """
    asked = model_questions(questions, catalog)
    scored = (shared_term_scores(asked, catalog).groupBy("question_id")
              .agg(F.collect_list(F.struct((-F.col("match_score")).alias("s"), F.col("position").alias("p"))).alias("hits")))
    hits = F.coalesce(F.col("hits"), F.array().cast("array<struct<s:double,p:int>>"))
    first = F.sequence(F.lit(0), F.least(F.col("total_columns"), F.lit(top_k)) - 1)
    padding = F.transform(F.array_except(first, F.transform(hits, lambda h: h["p"])),
                          lambda p: F.struct(F.lit(0.0).alias("s"), p.alias("p")))
    best = F.slice(F.array_sort(F.concat(hits, padding)), 1, top_k)
    top = (asked.join(scored, "question_id", "left")
           .select("question_id", "model_id", "query_tokens", F.posexplode(best).alias("i", "b"))
           .select("question_id", "model_id", "query_tokens", (F.col("i") + 1).cast("int").alias("rank"),
                   F.col("b.p").alias("position"), F.abs("b.s").alias("match_score")))
    return top.join(catalog, ["model_id", "position"]).select(
        "question_id", "model_id", "rank", "position", "name", "description",
        "data_type", "verified_sql", "match_score", "total_columns", "query_tokens")
