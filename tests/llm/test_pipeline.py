"""End-to-end pipeline tests on a synthetic corpus with injected bad records and on an empty corpus."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import make_documents, generate_prose
from wardhouse.llm.corpus import TABLES
from wardhouse.session import create_local_df


def write_labels(spark, data_dir, labels):
    create_local_df(spark, labels, TABLES["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_removes_only_expected_records(spark, tmp_path, word_tokenizer):
    langs = {n: ["aa", "bb"][n % 2] for n in range(120)}
    clean = {
        n: generate_prose(n, 20_000 if n == 0 else 20 + n, lang)
        for n, lang in langs.items()
    } | {None: generate_prose(999, 50)}
    low_quality = {
        n: generate_prose(n, 60).upper().replace(" ", "!! ") for n in range(200, 230)
    }
    no_language = {300: None, 301: "", 302: "12 34. 56"}
    duplicates = {400: clean[100], 401: clean[101] + " more", 402: clean[0][:-100]}
    texts = clean | low_quality | no_language | duplicates
    ids = [*texts, 7, 7]
    sources = [[None, "web", "books"][(n or 0) % 3] for n in ids]
    docs = make_documents(
        spark, [texts[n] for n in ids], ids, [langs.get(n) for n in ids], sources
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "lang_pred", "component_id", "size", "ids"], F.lit("clash")
        )
    )
    write_labels(
        spark,
        tmp_path,
        [
            (n, int(n not in low_quality), None)
            for n in texts
            if n not in range(220, 230)
        ],
    )

    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_columns, docs = docs.columns, spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
        assert (
            name == "packing"
            or docs.columns == input_columns
            and docs.first()[5:] == ("clash",) * 5
        )

    assert id_counts_by_stage[0] == Counter(n for n in ids if n not in low_quality)
    assert id_counts_by_stage[1] == id_counts_by_stage[0] - Counter(no_language.keys())
    assert id_counts_by_stage[2] == Counter(clean.keys())
    assert (
        id_counts_by_stage[3].keys() <= clean.keys()
        and max(id_counts_by_stage[3].values()) == 3
    )
    token_counts = dict(docs.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        n: count * (len(word_tokenizer.ids(clean[n])) + 1)
        for n, count in id_counts_by_stage[3].items()
    }


def test_empty_corpus_yields_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
