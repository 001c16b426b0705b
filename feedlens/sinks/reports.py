"""Format, write and read human-readable text reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import concat, lit

from feedlens.frames import create_small_dataframe
from feedlens.functions.columns import ColumnOrName, as_column

# Report templates. Whitespace is significant, and each %s takes one value.
CENTERS_HEADING = "Cluster centers:"
CENTER_LINE = " [%s,%s]"
CLUSTER_LINE = "Tweet%s is in cluster %s"
COST_LINE = "Cost: %s"
PREDICTIONS_HEADING = (
    "The results of %s examples printed in the following format\n"
    "Review --> Predicted Review --> Actual Review"
)
PREDICTION_LINE = "%s --> %s -->  %s"
AUC_LINE = "Area under ROC = %s"
HOLDOUT_AUC_LINE = "Area under ROC on the holdout alone = %s"
SECOND_AVERAGE_LINE = "Average number of %s in a tweet: %s"
SLIDING_AVERAGE_LINE = "Average number of %s in a tweet in 30 seconds window: %s"
AVERAGE_LINES = {"second": SECOND_AVERAGE_LINE, "sliding": SLIDING_AVERAGE_LINE}
WINDOW_HEADING = "Time: %s ms (%s)"
RANKING_LINE = "(%s,%s)"


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute a value for each %s in the template; like `format_string`, but much cheaper."""
    prefix, *suffixes = template.split("%s")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [as_column(value).cast("string"), lit(suffix)]
    return concat(*parts)


def format_window(window: Row) -> str:
    """Format a finalized window for the console: a heading, both averages and the ranking."""
    average_template = AVERAGE_LINES[window.scope]
    lines = [
        WINDOW_HEADING % (window.window_end_ms, window.scope),
        average_template % ("characters", window.avg_chars),
        average_template % ("words", window.avg_words),
        *(
            RANKING_LINE % entry
            for entry in zip(window.top_counts, window.top_tags, strict=True)
        ),
    ]
    return "\n".join(lines)


def write_report(sorted_df: DataFrame, output_dir: str, report_name: str) -> None:
    """Overwrite the text files in `<output_dir>/<report_name>` with the `report_line` column.

    Each task writes its own file. Reading the files in name order preserves the sort order.
    """
    sorted_df.select("report_line").write.mode("overwrite").text(
        f"{output_dir}/{report_name}"
    )


def write_summary(spark: SparkSession, output_dir: str, lines: Sequence[str]) -> None:
    """Write a job's summary metrics to a single text file in `<output_dir>/summary`."""
    df = create_small_dataframe(spark, [("\n".join(lines),)], "line string")
    df.write.mode("overwrite").text(f"{output_dir}/summary")


def read_short_report(
    spark: SparkSession, output_dir: str, report_name: str
) -> list[str]:
    """Collect a report's lines to the driver. Use only for reports known to be small."""
    files = spark.read.text(f"{output_dir}/{report_name}", wholetext=True).orderBy(
        "_metadata.file_name"
    )
    return "".join(file.value for file in files.collect()).split("\n")[:-1]


def read_summary(spark: SparkSession, output_dir: str) -> str:
    return (
        spark.read.text(f"{output_dir}/summary", wholetext=True)
        .first()
        .value.rstrip("\n")
    )
