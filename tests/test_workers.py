"""Python code that runs outside the driver process must not depend on the
working directory: executors get the package shipped, and the custom source is
planned in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import sys, tempfile
    sys.path.insert(0, sys.argv[3])  # the package is visible to this process only
    from adlytics.session import build_session
    from adlytics.plans import people
    from adlytics.sources.record_feed import read_record_feed
    from adlytics.streaming import jobs

    spark = build_session("workers-check", master="local[2]", shuffle_partitions=2)
    spark.sparkContext.setLogLevel("ERROR")
    folder, scratch = sys.argv[1], tempfile.mkdtemp(dir=sys.argv[2])
    means = people.salary_mean_by_name_job(spark, folder).count()
    spark.read.parquet(folder + "/ad_click_feed.parquet").write.parquet(scratch + "/drop")
    query = jobs.capture_records(read_record_feed(spark, scratch + "/drop"), scratch + "/out", scratch + "/ck")
    jobs.finish(query)
    print("RESULT", means, spark.read.parquet(scratch + "/out").count())
''')


def test_jobs_with_python_tasks_run_from_any_directory(small, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, small, scratch, repo], cwd=scratch, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    line = [x for x in done.stdout.splitlines() if x.startswith("RESULT")][0]
    means, records = map(int, line.split()[1:])
    assert means > 0 and records > 0
