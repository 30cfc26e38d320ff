"""The shared scratch folder when the session names none."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from ballotlog.session import build_session, checkpoint_root, fresh_folder
spark = build_session("local[2]", "no-checkpoint-dir")
assert not spark.conf.get("spark.checkpoint.dir", None)
first, second = checkpoint_root(spark), checkpoint_root(spark)
assert first == second, (first, second)
path = fresh_folder(spark, "probe")
spark.range(3).write.parquet(path)
print(spark.read.parquet(path).count())
spark.stop()
"""


def test_local_session_without_a_checkpoint_setting(tmp_path):
    # An empty configuration folder, so no default names a checkpoint folder.
    conf = tmp_path / "conf"
    conf.mkdir()
    repo = str(Path(__file__).resolve().parents[1])
    env = {**os.environ, "SPARK_CONF_DIR": str(conf), "PYTHONPATH": os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.strip().splitlines()[-1] == "3"
