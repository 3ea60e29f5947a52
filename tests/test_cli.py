"""The command line: arguments counted from the end, exit codes, printed run path."""

from __future__ import annotations

from shardpack.__main__ import main
from shardpack.sources.sequencefile import read_sequence_files


def test_command_line(spark, tmp_path, capsys):
    assert main(["only", "three", "args"]) == 2
    assert main(["m.txt", "1e3", "2", str(tmp_path)]) == 2
    (tmp_path / "a.bin").write_bytes(b"A")  # made up for the test
    (tmp_path / "m1.txt").write_text("a.bin\n")
    (tmp_path / "m2.txt").write_text("a.bin\n")
    root = str(tmp_path / "out")
    code = main(["--base-dir", str(tmp_path), "--run-ts", "2026-02-03T04:05:06",
                 str(tmp_path / "m1.txt"), str(tmp_path / "m2.txt"), "10", "0", root])
    assert code == 0
    run = capsys.readouterr().out.strip().splitlines()[-1]
    assert run == root + "/IToSeq03022026040506"
    assert [r.key for r in read_sequence_files(spark, run).collect()] == ["a.bin_r_0", "a.bin_r_0"]
    assert main(["--base-dir", str(tmp_path), str(tmp_path / "missing.txt"), "1", "1", root]) == 1
