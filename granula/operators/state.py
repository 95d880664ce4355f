"""Lineage cuts and restartable progress for multi-stage jobs.

A job saves each finished stage or round through a :class:`RunState`. With a
state folder the stage is written there as Parquet, and a restarted job reads
back what was written whole instead of computing it again.
Without one, stages are written as Parquet under a fresh folder inside the
session's checkpoint folder: that still cuts the lineage, so a lost executor
costs one stage, not the whole job. Those tables go when the application ends. (Writing the table directly takes one
pass; ``DataFrame.checkpoint`` computes its input twice unless it is cached.)
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granula.session import checkpoint_dir

#: File that Spark adds to a table once all of it is written.
_WHOLE = "_SUCCESS"
#: File that marks the folder of a run, or the rounds of a stage, as finished.
_FINISHED = "_FINISHED"


class RunState:
    """Where a job keeps its finished stages.

    ``earlier`` names folders of stopped runs of the same job. Their stages are read, never changed, so a
    run that only seems to have stopped is not disturbed.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None, earlier: tuple[str, ...] = (), passing: bool = False):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/") if state_dir else None
        self.earlier = earlier
        self.passing = passing or not state_dir
        self.scratch = None
        if self.state_dir is None:
            root = checkpoint_dir(spark).rstrip("/")
            self.scratch = f"{root}/granula-stages/{uuid.uuid4().hex}"

    @classmethod
    def checkpointing(cls, spark: SparkSession) -> RunState:
        return cls(spark, None)

    @classmethod
    def at(cls, spark: SparkSession, state_dir: str | None) -> RunState:
        return cls(spark, state_dir)

    @classmethod
    def resuming(cls, spark: SparkSession, job_dir: str) -> RunState:
        """A new run in ``job_dir`` that goes on where stopped runs of the job ended.

        Call :meth:`finish` at the end. A job started after that computes everything anew.
        """
        probe = cls(spark, job_dir)
        runs = [f"{probe.state_dir}/{name}" for name in probe._names(probe.state_dir)]
        stopped = tuple(run for run in runs if not probe._exists(f"{run}/{_FINISHED}"))
        return cls(spark, f"{probe.state_dir}/{uuid.uuid4().hex}", stopped, passing=True)

    def scoped(self, prefix: str) -> RunState:
        """The same state with stage names under ``prefix``."""
        if self.state_dir is None:
            child = RunState(self.spark, None)
            child.scratch = f"{self.scratch}/{prefix}"
            return child
        return RunState(self.spark, f"{self.state_dir}/{prefix}", tuple(f"{run}/{prefix}" for run in self.earlier), self.passing)

    def finish(self) -> None:
        """Note that the job is done: its stages go when the application ends, and no later run reads them.

        A state folder that the caller named is kept.
        """
        if self.state_dir is not None and self.passing:
            for run in (self.state_dir, *self.earlier):
                self._touch(f"{run}/{_FINISHED}")
            folder, fs = self._hadoop(self.state_dir)
            fs.deleteOnExit(folder)

    # files ----------------------------------------------------------------
    def _hadoop(self, path: str):
        """The path and its file system, as the JVM sees them."""
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(sc._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        file, fs = self._hadoop(path)
        return fs.exists(file)

    def _names(self, path: str) -> list[str]:
        folder, fs = self._hadoop(path)
        return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []

    def _touch(self, path: str) -> None:
        file, fs = self._hadoop(path)
        fs.create(file, True).close()

    def _scratch_write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        folder, fs = self._hadoop(path)
        fs.deleteOnExit(folder)
        return self.spark.read.parquet(path)

    def _found(self, name: str) -> str | None:
        """Folder of the table ``name`` if this run or an earlier one wrote it whole."""
        folders = [f"{run}/{name}" for run in (self.state_dir, *self.earlier)] if self.state_dir else []
        return next((folder for folder in folders if self._exists(f"{folder}/{_WHOLE}")), None)

    # single stages ------------------------------------------------------
    def has(self, stage: str) -> bool:
        return self._found(stage) is not None

    def save(self, stage: str, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as ``stage`` and return a DataFrame reading it back."""
        if self.state_dir is None:
            return self._scratch_write(stage, df)
        found = self.load(stage)
        if found is not None:
            return found
        df.write.mode("overwrite").parquet(f"{self.state_dir}/{stage}")
        return self.spark.read.parquet(f"{self.state_dir}/{stage}")

    def load(self, stage: str) -> DataFrame | None:
        path = self._found(stage)
        return self.spark.read.parquet(path) if path else None

    # rounds ---------------------------------------------------------------
    def last_round(self, stage: str) -> tuple[int, DataFrame] | None:
        """Number and table of the latest round written whole."""
        runs = (self.state_dir, *self.earlier) if self.state_dir else ()
        names = {name for run in runs for name in self._names(f"{run}/{stage}") if name.startswith("round=")}
        for name in sorted(names, reverse=True):
            table = self.load(f"{stage}/{name}")
            if table is not None:
                return int(name.removeprefix("round=")), table
        return None

    def save_round(self, stage: str, rnd: int, df: DataFrame) -> DataFrame:
        name = f"{stage}/round={rnd:05d}"
        if self.state_dir is None:
            return self._scratch_write(name, df)
        df.write.mode("overwrite").parquet(f"{self.state_dir}/{name}")
        return self.spark.read.parquet(f"{self.state_dir}/{name}")

    def drop_round(self, stage: str, rnd: int) -> None:
        """Delete a round that this object wrote and nothing reads any more."""
        if self.passing:
            folder, fs = self._hadoop(f"{self.state_dir or self.scratch}/{stage}/round={rnd:05d}")
            fs.delete(folder, True)

    def is_done(self, stage: str) -> bool:
        runs = (self.state_dir, *self.earlier) if self.state_dir else ()
        return any(self._exists(f"{run}/{stage}/{_FINISHED}") for run in runs)

    def mark_done(self, stage: str) -> None:
        if self.state_dir is not None:
            self._touch(f"{self.state_dir}/{stage}/{_FINISHED}")


def input_key(df: DataFrame, *params: object) -> str:
    """A name for progress on ``df`` with these parameters.

    It changes when one of the input files is replaced, grows or is read from another place.
    """
    sc = df.sparkSession.sparkContext
    seen = []
    for name in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        seen.append((name, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr((df.schema.simpleString(), seen, params)).encode()).hexdigest()[:24]


def first_or_none(df: DataFrame, col: str):
    """Value of ``col`` in the first row, or None for an empty frame."""
    rows = df.select(F.col(col)).limit(1).collect()
    return rows[0][0] if rows else None


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return a frame reading it back.

    Cuts the lineage of a result that several later steps read.
    """
    return RunState.checkpointing(df.sparkSession).save(name, df)
