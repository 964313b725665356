"""The shared folder: taken from the session, or invented once per local application."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_local_session_without_checkpoint_setting_gets_one_folder():
    script = textwrap.dedent("""
        from pyspark.sql import SparkSession
        from stocktally.session import materialize, run_dir, shared_dir
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        first, second = shared_dir(spark), shared_dir(spark)
        assert first == second and run_dir(spark, "x").startswith(first + "/x-")
        assert materialize(spark.range(10)).count() == 10
        print("ok")
    """)
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-conf-"),
               PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    result = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True,
                            timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    assert result.stdout.strip().endswith("ok")
