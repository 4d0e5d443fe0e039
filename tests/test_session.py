"""Session settings the jobs rely on, checked in a separate process."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import json, sys
sys.path.insert(0, {root!r})
from planlines.session import build_session, max_broadcast_bytes, checkpoint_dir
spark = build_session("local[2]", shuffle_partitions=32,
                      extra_conf={{"spark.checkpoint.dir": {ckpt!r}}})
print(json.dumps({{
    "initial": spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"),
    "shuffle": spark.conf.get("spark.sql.shuffle.partitions"),
    "aqe": spark.conf.get("spark.sql.adaptive.enabled"),
    "ui": spark.conf.get("spark.ui.enabled"),
    "broadcast": max_broadcast_bytes(spark),
    "checkpoint": checkpoint_dir(spark),
}}))
spark.stop()
"""


def test_build_session_settings():
    ckpt = os.path.join(tempfile.mkdtemp(prefix="planlines-session-"), "ckpt")
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT, ckpt=ckpt)],
                         capture_output=True, text=True, timeout=300, check=True)
    settings = json.loads(out.stdout.strip().splitlines()[-1])
    assert settings["initial"] == "32" and settings["shuffle"] == "32"
    assert settings["aqe"] == "true" and settings["ui"] == "false"
    assert settings["broadcast"] == 128 * 1024 * 1024
    # The folder named by the setting wins over any folder of the library's own.
    assert ckpt in settings["checkpoint"]
