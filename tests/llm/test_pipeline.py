from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from knotwork.llm.tokenizing import ID_TYPE, tokenizer_path
from knotwork.sources.store import read_table, write_tables
from tests.llm.corpora import row_multiset, documents, edge_case_rows, random_text
from tests.support import make_dataframe


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = random_text("question", 12)
    rows = edge_case_rows() + [
        (n, f"{random_text(n, 60)}\nAll rights reserved", "c") for n in range(10, 16)
    ]
    rows += [(20, random_text(20, 200), "a"), (21, random_text(20, 201), "b")]
    rows += [(22, f"{random_text(22, 60)} {question}", "a")]
    # The email address is synthetic.
    rows += [
        (23, f"{random_text(23, 60)} ann@example.org", None),
        (24, "la " * 99, "a"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    benchmark = make_dataframe(spark, [(1, question)], "item_id long, text string")
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_tables(input_dir, {"documents": docs, "benchmark": benchmark})

    packed = corpus_pipeline.run(spark, input_dir, output_dir)

    expected = [
        (1, random_text(1, 70)),
        (1, random_text(2, 60)),
        (None, random_text(3, 55)),
        (2**62, random_text(4, 30_000)),
    ]
    expected += [(10 + n, random_text(10 + n, 60)) for n in range(6)]
    expected += [(20, random_text(20, 200)), (23, f"{random_text(23, 60)} [EMAIL]")]
    results = [
        read_table(spark, output_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [result.count() for result in results] == [15, 13, 12, 12]
    assert all(result.dtypes == docs.dtypes for result in results)
    assert row_multiset(results[-1], "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, len(text)) for doc_id, text in expected
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    ids_by_doc = defaultdict(list)
    for piece in packed.filter("NOT doc_id <=> 1").orderBy("piece").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == dict(expected[2:])


@pytest.mark.parametrize(
    ("name", "n_documents"),
    {
        "quality_rules": 5,
        "near_dedup": 7,
        "decontamination": 10,
        "pii": 10,
        "packing": 10,
    }.items(),
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_folder, name, n_documents
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, edge_case_rows())
    result = stage(spark, docs, small_folder)
    if name == "packing":
        assert result.filter("piece = 0").count() == n_documents
    else:
        output_rows = row_multiset(result)
        assert output_rows <= row_multiset(docs) and output_rows.total() == n_documents
    assert stage(spark, documents(spark, []), small_folder).count() == 0
