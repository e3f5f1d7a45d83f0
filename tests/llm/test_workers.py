"""Corpus operators on workers that have no copy of the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from quarry.llm import language_model, licenses, packing, token_counts, toxicity
from quarry.session import local_session

def present(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(present=importlib.util.find_spec("quarry") is not None)[["present"]]

spark = local_session(cores="2", shuffle_partitions=2)
docs = spark.createDataFrame([(n, "plain gruntling words" if n % 2 else "Licensed under the MIT License.") for n in range(40)], "doc_id long, text string")
assert not docs.mapInPandas(present, "present boolean").first()[0]
labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
assert toxicity.score(docs, labels).where("toxicity >= 0.5").count() == 20
assert packing.pack_documents(docs).count() == 40
assert licenses.scan_licenses(docs).count() == 20
edits = docs.withColumn("edits", F.expr("array(named_struct('start', 0L, 'size', 1L, 'new', 'x'))"))
assert token_counts.count_edited(edits).count() == 40
assert language_model.score_texts(docs, F.lit(True)).count() == 40
spark.stop()
"""


def test_functions_travel_with_their_code(tmp_path):
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    folder = str(Path(__file__).resolve().parents[2])
    done = subprocess.run([sys.executable, "-c", JOB, folder], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
