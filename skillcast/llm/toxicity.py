"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word beginnings is learned from the labelled rows, trees are grown
on features that it gives, and isotonic regression turns the trees' output into
a probability.  So that no step sees rows that the step before learned from,
the labelled rows of either class are dealt into two halves: each half's lexicon
serves the other, and so do each half's trees.  What scores new texts is learned
from all of them.  The features are rates of a text's words and characters, so
they don't depend on its length; labels, language and source are never among
them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.llm.text import DOCUMENT_COLUMNS, SPACE_CHARACTERS, let, read_documents, whole_text, words
from skillcast.session import cut_lineage
from skillcast.sources.tables import table_path

LABELLED_ROWS = 20_000  # the most that are learned from
LEXICON_SIZE = 1_000
STEM = 5
FEWEST_TEXTS = 3  # toxic texts that use a word before it enters the lexicon

# Words that address the reader, in English, French, Spanish and German.
SECOND_PERSON = ["you", "your", "yours", "u", "ur", "tu", "toi", "te", "vous", "votre", "ton"]
SECOND_PERSON += ["ti", "usted", "ustedes", "eres", "du", "dich", "dir", "dein", "ihr", "euch"]
# Characters that stand in for letters in disguised words.
DISGUISES, LETTERS = "013457@$", "oieastas"

FEATURES = ["strong", "likely", "addressed", "hits", "second_person", "capitals", "punctuation", "disguised"]


@dataclass
class Model:
    """A fitted scorer; if all labels agree, only ``base_rate``."""

    strong: list[str]
    likely: list[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _plain_words(text: Column) -> Column:
    """Lower-case words without disguises and punctuation."""
    plain = F.translate(F.lower(text), DISGUISES, LETTERS)
    return words(F.regexp_replace(plain, r"[^\p{L}\x20\x09-\x0D]+", ""))


def _features(text: Column, strong: list[str], likely: list[str]) -> Column:
    """The dense features of a text as one struct.

    Words become one letter each (``x`` and ``w`` for the lexicon's two parts,
    ``y`` for the second person), so densities and proximity are counts in a
    short string.
    """

    def code(word: Column) -> Column:
        stem = F.substring(word, 1, STEM)
        return (
            F.when(word.isin(SECOND_PERSON), "y").when(stem.isin(strong), "x").when(stem.isin(likely), "w").otherwise(".")
        )

    coded = F.array_join(F.transform(_plain_words(text), code), "")
    chars = F.greatest(F.length(F.translate(text, SPACE_CHARACTERS, "")), F.lit(1))
    of = lambda pattern: F.regexp_count(text, F.lit(pattern))

    def rates(c: Column) -> Column:
        n = F.greatest(F.length(c), F.lit(1))
        count = lambda letters: F.length(c) - F.length(F.translate(c, letters, ""))
        values = [
            count("x") / n,
            count("w") / n,
            F.regexp_count(c, F.lit("y[^y]{0,3}?[xw]|[xw][^xw]{0,3}?y")) / n,
            F.least(count("x"), F.lit(10)),
            count("y") / n,
            of(r"\p{Lu}") / chars,
            of(r"[!?*#%&$]") / chars,
            of(r"\p{L}[0-9@$*]+\p{L}") / n,
        ]
        return F.struct(*(v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)))

    return let(coded, rates)


def _lexicon(rows: DataFrame) -> tuple[list[str], list[str]]:
    """Word beginnings that mostly toxic texts use: nearly always, and more often than not."""
    stems = rows.select("toxic", F.explode(F.array_distinct(F.transform(_plain_words(F.col("text")), lambda w: F.substring(w, 1, STEM)))).alias("stem"))
    used = (
        stems.filter(F.length("stem") >= 3)
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("toxic") >= FEWEST_TEXTS) & (F.col("toxic") > 0.5 * F.col("n")))
        .orderBy(F.desc(F.col("toxic") * F.col("toxic") / F.col("n")), "stem")
        .limit(LEXICON_SIZE)
        .collect()
    )
    sure = lambda r: r.toxic >= 0.9 * r.n and r.toxic >= 3 * FEWEST_TEXTS
    return [r.stem for r in used if sure(r)], [r.stem for r in used if not sure(r)]


def _with_vector(docs: DataFrame, model: Model) -> DataFrame:
    docs = docs.withColumn("_f", _features(whole_text(), model.strong, model.likely))
    named = docs.withColumns({f"_f_{n}": F.col(f"_f.{n}") for n in FEATURES}).drop("_f")
    vector = VectorAssembler(inputCols=[f"_f_{n}" for n in FEATURES], outputCol="_vector")
    return vector.transform(named).drop(*(f"_f_{n}" for n in FEATURES))


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts they name.

    At most ``most`` labelled rows are used, chosen by a hash of their id.
    Labels that are NULL or name no document are left out.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(order, "doc_id").limit(most)
    # A bounded sample: two windows over its labels.
    in_turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit("half")), "doc_id"))
    chosen = chosen.withColumn("half", in_turn % 2)
    rows = cut_lineage(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id"))
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    model = Model(*_lexicon(rows), (toxic + 0.5) / (n + 1) if n else 0.0)
    if toxic in (0, n):
        return model
    label = F.col("toxic").cast("double").alias("label")
    of_half = [_with_vector(rows.filter(F.col("half") == h), Model(*_lexicon(rows.filter(F.col("half") != h)), 0.0)) for h in (0, 1)]
    seen = cut_lineage(of_half[0].unionByName(of_half[1]).select("half", label, "_vector").coalesce(2))  # a bounded sample
    raw = [_grow(seen.filter(F.col("half") != h)).transform(seen.filter(F.col("half") == h)) for h in (0, 1)]
    raw = raw[0].unionByName(raw[1]).select("label", vector_to_array("_probability")[1].alias("_score"))
    model.trees = _grow(seen)
    isotonic = IsotonicRegression(featuresCol="_score", labelCol="label", predictionCol="toxicity")
    model.calibration = isotonic.fit(raw.coalesce(1))
    return model


def _grow(rows: DataFrame) -> GBTClassificationModel:
    trees = GBTClassifier(featuresCol="_vector", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1)
    return trees.setPredictionCol("_class").setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(rows)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that a text is toxic; missing texts count as empty."""
    if model.trees is None or model.calibration is None:
        return docs.withColumn("toxicity", F.lit(model.base_rate))
    raw = model.trees.transform(_with_vector(docs, model))
    raw = raw.withColumn("_score", vector_to_array("_probability")[1])
    scored = model.calibration.transform(raw).drop("_vector", "_class", "_raw", "_probability", "_score")
    return scored.withColumn("toxicity", F.least(F.greatest("toxicity", F.lit(0.0)), F.lit(1.0)))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score under one half."""
    return with_scores(docs, fit(docs, labels)).filter("toxicity < 0.5").select(*DOCUMENT_COLUMNS)


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, kept from learning; a missing id is never held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % 5
    return F.coalesce(fold == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that aren't held out."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = read_labels(spark, tables_dir).filter(~held_out(F.col("doc_id")))
    return with_scores(docs, fit(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
