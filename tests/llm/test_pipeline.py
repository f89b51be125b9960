import corpus_pipeline
from chatpulse.llm import near_duplicates, personal_data
from chatpulse.llm.corpus import written
from chatpulse.sources.tables import read_table


def test_stages_hand_on_documents_and_take_effect(spark, small_dir):
    first = docs = read_table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), written(stage(spark, docs, small_dir), "test_pipeline")
        assert docs.schema == first.schema and 0 < docs.count() <= before, name
    assert near_duplicates.near_duplicate_groups(docs).where("not kept").isEmpty()
    assert personal_data.find_personal_data(docs).where("exists(spans, s -> s.certain)").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_near_duplicates_are_dropped_by_row(spark, documents):
    text, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two"))
    docs = documents([(None, text), (7, text), (5, text + " more"), (5, text), (5, other), (None, other + " more"), (None, "last"), (None, "last"), (8, ""), (8, None)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.schema == docs.schema
    assert sorted(((r.doc_id, (r.text or "")[:4]) for r in left.collect()), key=str) == [(5, "one0"), (5, "two0"), (8, ""), (8, ""), (None, "last")]
