"""Log files that keep growing, followed from run to run.

A run reads what each file has gained since the last one, in ranges that tasks
share, and appends the finished lines to a table. A last line without its line
feed waits for a later run. How far each file has been read is stored after the
lines: a run that fails in between is repeated and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bytes to a range.
RANGE_BYTES = 8 << 20

_POSITIONS = "type string, path string, bytes long, lines long, run long"


def _read(path: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store that the workers can open."""
    uri = path if "://" in path else path.replace("file:/", "file:///", 1) if path.startswith("file:/") else f"file://{path}"
    system, name = pyarrow.fs.FileSystem.from_uri(uri)
    with system.open_input_file(name) as file:
        return file.read_at(size, start)


def read_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """How far each file has been read: type, path, bytes, lines and run."""
    try:
        every = spark.read.schema(_POSITIONS).parquet(f"{checkpoint}/positions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _POSITIONS)
    return every.groupBy("type", "path").agg(F.max_by(F.struct("bytes", "lines", "run"), "run").alias("at")).select("type", "path", "at.*")


def _ranges(files: DataFrame, positions: DataFrame) -> DataFrame:
    """New bytes of each file in ranges: type, path, lines (read before), done (bytes), start and end."""
    gained = (files.join(positions.drop("run"), ["type", "path"], "left")
              .withColumns({"done": F.coalesce("bytes", F.lit(0)), "lines": F.coalesce("lines", F.lit(0))}).where("length > done"))
    return (gained.withColumn("start", F.explode(F.sequence("done", F.col("length") - 1, F.lit(RANGE_BYTES))))
            .select("type", "path", "lines", "done", "start", F.least("length", F.col("start") + RANGE_BYTES).alias("end")))


def _shared_out(ranges: DataFrame) -> DataFrame:
    """A row only names the bytes to read. So the number of tasks is set here:
    by the rows' own size, adaptive execution would put all of them in one."""
    return ranges.repartition(4 * ranges.sparkSession.sparkContext.defaultParallelism)


def _line_feeds(ranges: DataFrame) -> DataFrame:
    """Add feeds, the number of line feeds in each range, and stop, the place after the last one."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feeds, stops = [], []
            for row in batch.to_pylist():
                data = _read(row["path"], row["start"], row["end"] - row["start"])
                feeds.append(data.count(b"\n"))
                stops.append(row["start"] + data.rindex(b"\n") + 1 if feeds[-1] else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(feeds, pa.int64()), pa.array(stops, pa.int64())],
                                             [*batch.schema.names, "feeds", "stop"])

    return _shared_out(ranges).mapInArrow(
        counted, "type string, path string, lines long, done long, start long, end long, feeds long, stop long")


def _finished_lines(ranges: DataFrame) -> DataFrame:
    """type, path, line_no and line of every line that ends in a range, wherever it begins."""
    before = Window.partitionBy("type", "path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.select("type", "path", (F.col("lines") + F.coalesce(F.sum("feeds").over(before), F.lit(0))).alias("first"),
                           F.coalesce(F.max("stop").over(before), "done").alias("begin"), "stop").where("stop is not null")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            # Other bytes than UTF-8 become replacement characters.
            lines = _read(row["path"], row["begin"], row["stop"] - row["begin"]).decode(errors="replace").split("\n")[:-1]
            for a in range(0, len(lines), 10_000):
                part = lines[a:a + 10_000]
                yield pa.record_batch([pa.array([row["type"]] * len(part), pa.string()), pa.array([row["path"]] * len(part), pa.string()),
                                       pa.array(range(row["first"] + a + 1, row["first"] + a + len(part) + 1), pa.int64()), pa.array(part, pa.string())],
                                      ["type", "path", "line_no", "line"])

    return _shared_out(placed).mapInArrow(split, "type string, path string, line_no long, line string")


def tail_logs(spark: SparkSession, folders: dict[str, str], out_dir: str, checkpoint: str) -> int:
    """Append the lines that the files of some folders have gained since the
    last run to the table ``out_dir`` (type, path, line_no from 1, line).

    ``folders`` maps a log type to its folder; files that appear later are
    picked up. Only a line feed ends a line, and empty lines count. Files may
    only grow: rotated logs need a new name. Returns the number of files read.
    """
    files = None
    for log_type, folder in folders.items():
        some = spark.read.format("binaryFile").load(folder).select(F.lit(log_type).alias("type"), "path", "length")
        files = some if files is None else files.unionByName(some)
    positions = read_positions(spark, checkpoint)
    run = (positions.agg(F.max("run")).first()[0] or 0) + 1
    # Lengths are taken once: what a file gains meanwhile is for the next run.
    ranges = _line_feeds(_ranges(files, positions)).checkpoint()
    _finished_lines(ranges).write.mode("overwrite").parquet(f"{out_dir}/run={run}")
    moved = ranges.groupBy("type", "path").agg(F.max("stop").alias("bytes"), (F.first("lines") + F.sum("feeds")).alias("lines")).where("bytes is not null")
    moved = moved.withColumn("run", F.lit(run).cast("long"))
    moved.write.mode("overwrite").parquet(f"{checkpoint}/positions/step={run}")
    return moved.count()
