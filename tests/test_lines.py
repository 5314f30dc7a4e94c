"""Line numbers of text files that many tasks read."""

import os

from feedgate.sources.lines import numbered_lines


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    texts = {"a.txt": "".join(f"line {i} {'x' * (i % 50)}\n" for i in range(1, 3001)), "b.txt": "one\r\n\r\nthree", "empty.txt": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = numbered_lines(spark, str(tmp_path))
        got = sorted((r.feed_file, r.line_no, r.line) for r in lines.collect())
        assert spark.read.text(str(tmp_path / "a.txt")).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = [(os.path.basename(n), i, x) for n, t in texts.items() for i, x in enumerate(t.splitlines(), 1)]
    assert got == sorted(want)
