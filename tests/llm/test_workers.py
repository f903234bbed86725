"""Operators on workers that cannot import this library."""

import os
import subprocess
import sys
from pathlib import Path

import tillroll

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import os
from pyspark.sql import functions as F
from tillroll.llm import (byte_bpe, chat_format, decontamination, grade_classifier, jobs, language_id, prefix_trie,
                          recurrent_lm, repeated_spans, simhash, token_alignment, toxicity, warc)
from tillroll.session import build_session, stored, work_dir

spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})

def has_library(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(found=importlib.util.find_spec("tillroll") is not None)

assert not spark.range(1).mapInPandas(has_library, "id long, found boolean").first()["found"]
docs = spark.range(60).selectExpr("id AS doc_id", "concat('some words of text ', id % 50, ' and more') AS text", "IF(id % 2 = 0, 'aa', 'bb') AS lang")
labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic", "int(doc_id % 3) AS grade")
turns = docs.selectExpr("doc_id AS conv_id", "0 AS turn", "'user' AS role", "text")
vocabulary = jobs.vocabulary()
folder = work_dir(spark, "pages")
results = [
    decontamination.find_contamination(docs, docs.selectExpr("string(doc_id) AS item_id", "text")),
    byte_bpe.decode(byte_bpe.encode(docs, vocabulary, chunk_chars=10), vocabulary),
    grade_classifier.grade(docs, grade_classifier.learn_grades(docs, labels)),
    simhash.near_duplicate_groups(docs),
    recurrent_lm.score_documents(docs, docs),
    repeated_spans.remove_repeats(docs.select("doc_id", "text")),
    warc.read_archives(stored(warc.write_archives(docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html"), folder), "files"), folder),
    toxicity.rate(docs, toxicity.fit(docs, labels)),
    token_alignment.describe_alignment(docs, token_alignment.default_tokenizers()),
    language_id.identify(docs, language_id.learn_languages(docs)),
]
assert [r.count() for r in results] == [60] * len(results), [r.count() for r in results]
for r in results:
    r.write.format("noop").mode("overwrite").save()
prefix_trie.shared_beginnings(prefix_trie.conversation_paths(turns)).write.format("noop").mode("overwrite").save()
chat_format.describe_chats(chat_format.format_chats(turns, vocabulary), vocabulary).write.format("noop").mode("overwrite").save()
print("all ran")
"""


def test_all_operators_run_where_only_the_driver_has_the_library(tmp_path):
    (tmp_path / "run.py").write_text(SCRIPT)
    home = str(Path(tillroll.__file__).parents[1])
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "run.py", home], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.returncode == 0 and "all ran" in done.stdout, done.stderr[-3000:]
