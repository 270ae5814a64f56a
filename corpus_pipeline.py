"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to Parquet and read back, so a failure loses at most the stage that was running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tierwise.llm.decontamination import drop_contaminated
from tierwise.llm.frames import wrap_original_row
from tierwise.llm.jaccard_join import drop_near_duplicates
from tierwise.llm.language_id import fit_language_model, filter_by_language_score
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.mixing import mix_sources
from tierwise.llm.queries import rotating_weights
from tierwise.runtime import new_work_folder
from tierwise.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and keep texts mostly in one known language.

    Drops null texts and texts with no letters. Drops all rows if no document has a ``lang``.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and recompute ``n_chars`` for modified rows.

    The first occurrence of each line is kept, so one copy of a heavily duplicated text remains.
    No rows are dropped, even if their text is null or becomes empty.
    """
    stripped_df = drop_repeated_lines(wrap_original_row(docs), keep_first=True)
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_n_chars = when(size("dropped_lines") > 0, length("text"))
        row = row.withField(
            "n_chars", updated_n_chars.otherwise(col("original.n_chars"))
        )
    return stripped_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID in each group.

    Null and blank texts are not treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row each time a document is sampled, with its position.

    Texts with no words are never sampled, and a null source is treated as a separate source.
    """
    return mix_sources(docs, rotating_weights(docs)).arrange(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, writing each result to shared storage."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
