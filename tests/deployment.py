"""Test harness that runs a live job as it would be deployed."""

from pathlib import Path

from feedlens.frames import create_small_dataframe
from feedlens.functions.geometry import Center
from feedlens.operators.classification.lexicon import Lexicon
from feedlens.sources.landing import read_landing_stream
from feedlens.sources.tables import POST_SCHEMA
from feedlens.streaming import averages, sentiment
from feedlens.streaming.job import LiveJob
from tests.support import collect_rows

TWO_CENTERS = [Center(1, 0.0, 0.0), Center(2, 10.0, 0.0)]


class Deployment:
    """Manage a live job's directories and rebuild the job on every run to simulate a restart."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        define_job,
        schema: str = POST_SCHEMA,
        max_files=None,
    ):
        self.spark = spark
        self.folder = base_dir
        self.define = define_job
        self.schema = schema
        self.options = {"max_files_per_batch": max_files}
        (base_dir / "input").mkdir(parents=True)

    def land(self, *rows):
        df = create_small_dataframe(self.spark, rows, self.schema).coalesce(1)
        df.write.mode("append").parquet(str(self.folder / "input"))

    def job(self) -> LiveJob:
        job = LiveJob(
            self.spark, f"{self.folder}/output", f"{self.folder}/state", partitions=2
        )
        input_df = read_landing_stream(
            self.spark, str(self.folder / "input"), self.schema, **self.options
        )
        self.define(input_df, job)
        return job

    def run(self, *rows, finish: bool = False) -> LiveJob:
        if rows:
            self.land(*rows)
        job = self.job()
        if finish:
            job.finish()
        else:
            job.catch_up()
        return job

    def forget_last_commits(self):
        """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
        for commits_dir in self.folder.glob("state/checkpoints/*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )

    def state(self, name: str):
        return self.spark.read.format("statestore").load(
            f"{self.folder}/state/checkpoints/{name}"
        )

    def carried(self, name: str, batch_id: int):
        return self.spark.read.parquet(
            f"{self.folder}/state/carried/{name}/slot-{batch_id % 2}"
        )


def read_job_tables(job):
    return {name: collect_rows(job.read(name)) for name in job.table_names}


def publish_two_regions(posts, job):
    averages.publish_region_averages(posts, job, TWO_CENTERS)


def publish_mood_by_one_term(posts, job):
    weights_df = job.spark.sql("SELECT '#a' AS term, 0.5::decimal(6,3) AS weight")
    sentiment.publish_mood(posts, job, Lexicon(weights_df))
