"""Benchmark passages against brute force, and the corpus pipeline's decisions."""

import re

import pytest

import corpus_pipeline
from vecsim.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_hits_equal_brute_force(spark, odd_documents, odd_texts, no_documents):
    texts = dict(odd_texts)
    passage = " ".join(texts[20].split()[5:40])
    items = [(1, passage.upper()), (2, passage), (11, "Ünïcödé ÉÉ"), (3, None), (4, "..."), (5, "never seen words"), (None, texts[21])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(len(found) - 9, 1)):
            if found:
                windows.setdefault(tuple(found[i:i + 10]), set()).add(item)
    want = []
    for doc_id, text in odd_texts:
        found, hit, seen = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    seen |= {str(o) for o in owners if o is not None}
        want.append((doc_id or 0, len(found), len(hit), sorted(seen)))
    got = decontaminate.benchmark_hits(odd_documents, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids) for r in got) == sorted(want)
    assert sum(h > 0 for _, _, h, _ in want) >= 3
    assert decontaminate.benchmark_hits(no_documents, benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.benchmark_hits(odd_documents, benchmark.limit(0)).collect()} == {0}


def test_single_words_are_matched_without_their_document(spark, odd_documents, odd_texts, monkeypatch):
    plans, store = {}, decontaminate.stored

    def noted(df, job, name="table", partition_by=None):
        plans[name] = df._jdf.queryExecution().optimizedPlan()
        return store(df, job, name, partition_by)

    def outputs(node):
        children = node.children()
        return [node.output().mkString(" "), *(o for i in range(children.size()) for o in outputs(children.apply(i)))]

    monkeypatch.setattr(decontaminate, "stored", noted)
    benchmark = spark.createDataFrame([(1, dict(odd_texts)[20])], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.benchmark_hits(odd_documents, benchmark).collect() if r.n_hit] == [20]
    by_word = [o for o in outputs(plans["found"]) if "position#" in o]
    assert by_word and not any("words#" in o.replace("n_words#", "") or "plain#" in o for o in by_word)


@pytest.fixture(scope="module")
def tables(spark, odd_texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(i, t, "en", None, 0) for i, t in odd_texts], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _ in odd_texts if i], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, dict(odd_texts)[20])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_odd_and_empty_tables(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, tables)
        assert kept.columns == documents.columns and 0 < kept.count() <= documents.count()
        assert stage(spark, documents.limit(0), tables).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, tables, odd_texts):
    got = [r.doc_id for r in corpus_pipeline.run(spark, tables).collect()]
    named = [i for i in got if i is not None]
    assert len(named) == len(set(named)) and got.count(None) == 1  # the other one is an empty text, as document 10 is
    assert 13 in named and not {14, 20} & set(named)
    assert set(range(21, 31)) <= set(named)


def test_rows_without_own_id_are_judged_by_their_text(spark, tables, odd_texts):
    texts = dict(odd_texts)
    rows = [(None, texts[20]), (None, texts[22]), (None, texts[22]), (7, texts[20]), (7, texts[23]), (7, texts[24]), (8, texts[24])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_contaminated(spark, documents, tables).collect()
    assert sorted(map(str, clean)) == sorted(str(r) for r in documents.collect() if r.text != texts[20])
    single = corpus_pipeline.drop_near_duplicates(spark, documents, tables).collect()
    assert sorted((r.doc_id or 0, r.text) for r in single) == sorted([(0, texts[22]), (7, texts[20]), (7, texts[23]), (7, texts[24])])


def test_input_columns_keep_their_values_whatever_their_names(spark, tables, odd_texts):
    documents = spark.createDataFrame([(i, dict(odd_texts)[i], f"k{i}", i) for i in (21, 22)], "doc_id long, text string, row_key string, row long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        assert sorted(map(tuple, stage(spark, documents, tables).collect())) == sorted(map(tuple, documents.collect()))
