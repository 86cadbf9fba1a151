"""The lasting history of campaigns is computed once, then refreshed where source rows changed."""

import os
import subprocess
import sys
from listsmith import jobs
from listsmith.sources.tables import read_table

OTHER_APPLICATION = """
import sys
from listsmith.plans.history import HISTORY
from listsmith.session import build_session
from listsmith.sources.stored import StoredTable
spark = build_session(master="local[1]")
print("rows:", StoredTable(spark, sys.argv[1], HISTORY).read([2219]).count())
"""


def test_another_application_reads_the_history(spark, data_root, tmp_path):
    data_dir, out = f"{data_root}/sf0.001", str(tmp_path / "history")
    rows = jobs.campaign_history(spark, data_dir, out)
    assert rows.count() == read_table(spark, data_dir, "audience").select("campaign_id", "uid").distinct().count()
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", OTHER_APPLICATION, out], env=env, capture_output=True, text=True, timeout=120, check=True)
    assert f"rows: {rows.filter('campaign_id = 2219').count()}\n" in done.stdout
