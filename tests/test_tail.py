"""Growing files: every line arrives once and whole, whatever the steps. The lines are made up for the test."""

import random

import pytest

from logwarden.sources import tail


@pytest.mark.parametrize("size", [8 << 20, 13])
def test_growing_files(spark, scratch, tmp_path, size, monkeypatch):
    """Steps end inside lines and characters; one file appears later; one run has nothing new."""
    monkeypatch.setattr(tail, "RANGE_BYTES", size)
    choose = random.Random(size)
    lines = {name: ["".join(choose.choices("abé日 \r\t", k=choose.choice([0, 3, 40]))) for _ in range(60)] for name in ("web/a", "web/b", "db/a")}
    whole = {name: "".join(f"{x}\n" for x in own).encode() for name, own in lines.items()}
    folders = {kind: f"{scratch}/{kind}" for kind in ("web", "db")}
    for kind in folders:
        (tmp_path / kind).mkdir()
    for step in (1, 2, 2, 3):
        for name, data in whole.items():
            if name != "web/b" or step > 1:
                done = (tmp_path / f"{name}.log").stat().st_size if (tmp_path / f"{name}.log").exists() else 0
                with open(tmp_path / f"{name}.log", "ab") as file:
                    file.write(data[done:len(data) * step // 3])
        tail.tail_logs(spark, folders, f"{scratch}/out", f"{scratch}/ckpt")
    found = sorted((r.type, r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert found == sorted((*name.split("/")[:1], name.split("/")[1] + ".log", k, x) for name, own in lines.items() for k, x in enumerate(own, 1))


def test_a_repeated_run_replaces_its_lines(spark, scratch, tmp_path, monkeypatch):
    (tmp_path / "web").mkdir()
    (tmp_path / "web" / "a.log").write_text("one\ntwo\nthr")
    run = lambda: tail.tail_logs(spark, {"web": f"{scratch}/web"}, f"{scratch}/out", f"{scratch}/ckpt")
    run()
    with open(tmp_path / "web" / "a.log", "a") as file:
        file.write("ee\n")
    run()
    before = tail.read_positions(spark, f"{scratch}/ckpt").collect()
    # The same run again, as after a failure before its positions were stored.
    monkeypatch.setattr(tail, "read_positions", lambda spark, path: spark.read.parquet(f"{path}/positions/step=1"))
    run()
    monkeypatch.undo()
    assert tail.read_positions(spark, f"{scratch}/ckpt").collect() == before
    assert sorted((r.line_no, r.line) for r in spark.read.parquet(f"{scratch}/out").collect()) == [(1, "one"), (2, "two"), (3, "three")]


def test_tasks_share_the_ranges(spark, scratch, tmp_path, monkeypatch):
    """A range is a short row, however many bytes it stands for."""
    monkeypatch.setattr(tail, "RANGE_BYTES", 100)
    (tmp_path / "a.log").write_text("a line made up for the test\n" * 200)
    files = spark.createDataFrame([("web", f"{tmp_path}/a.log", 5600)], "type string, path string, length long")
    fed = tail._line_feeds(tail._ranges(files, tail.read_positions(spark, f"{scratch}/none")))
    sizes = fed.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 56 and max(sizes) < 20
