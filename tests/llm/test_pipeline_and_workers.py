"""The corpus pipeline over odd and empty tables, and encoders on workers that lack this package."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, _row string, node long"  # the last two clash with internal names
LABELS = "doc_id long, quality int, toxic int"

#: Encodes two texts both ways; only the process that starts Spark finds the package.
ENCODE = """
import sys
sys.path.insert(0, sys.argv[1])
from thermoloop.llm import piece_encoding, token_files
from thermoloop.session import build_session
spark = build_session("local[2]")
docs = spark.createDataFrame([(1, "Heat rises, slowly."), (2, None)], "doc_id long, text string")
pieces = piece_encoding.encode_pieces(docs, sys.argv[2] + "/piece_bpe_32k.model").orderBy("doc_id").collect()
with open(sys.argv[2] + "/byte_bpe_50k.json", encoding="utf-8") as vocabulary:
    token_files.write_token_files(docs, vocabulary.read(), sys.argv[3], end_id=2)
tokens = token_files.read_token_files(spark, sys.argv[3]).orderBy("doc_id").collect()
print("counts", pieces[0]["n_ids"] > 3, pieces[1]["n_ids"], tokens[0]["n_tokens"] > 4, tokens[1]["n_tokens"])
"""


def test_encoders_run_on_workers_without_this_package(tmp_path):
    root = str(Path(corpus_pipeline.__file__).parent)
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(root).resolve()]
    run = subprocess.run(
        [sys.executable, "-c", ENCODE, root, os.environ["TOKENIZER_DIR"], str(tmp_path / "tokens")],
        cwd=tmp_path, env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)}, capture_output=True, text=True, timeout=280, check=False,
    )
    assert "counts True 0 True 1" in run.stdout, run.stderr[-2000:]


@pytest.fixture(scope="module")
def odd_rows():
    """Documents made up for the test: prose, junk, copies, a person's data, and rows without id, text or source."""
    pick = random.Random(5)
    prose = [" ".join(pick.choice("heat wind room night north falls rises slowly again turns".split()) for _ in range(80)) for _ in range(60)]
    rows = [(i, t, "en", "a" if i % 3 else "b", 1) for i, t in enumerate(prose)]
    rows += [(100 + i, "### $$$ *** " * 30, "en", "a", 1) for i in range(30)]
    rows += [(200, prose[0], "en", "a", 1), (201, "Mrs Anna Smith, 551-555-0826 " + prose[1], None, None, None), (202, None, "en", "a", 1), (None, prose[2] + " end", "en", "b", 1), (5, prose[5], "en", "b", 1)]
    return [(*r, "x", 1) for r in rows]


def test_pipeline_over_odd_and_empty_tables(spark, odd_rows, tmp_path):
    labels = [(i, int(i < 100), 0) for i in [*range(60), *range(100, 130)]]
    for name, docs in (("odd", odd_rows), ("empty", [])):
        spark.createDataFrame(docs, DOCUMENTS).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame(labels if docs else [], LABELS).write.parquet(str(tmp_path / name / "labels.parquet"))
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()}
    assert not kept & {200, *range(100, 130)} and len(kept & set(range(60))) > 50
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).collect() == []
