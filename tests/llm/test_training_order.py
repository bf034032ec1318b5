import glob

import numpy as np
import pytest
from tokenizers import Tokenizer

from courierlake.llm import training_order as o
from courierlake.llm.token_counts import vocabulary_path


@pytest.mark.parametrize("n", [1, 2, 3, 17, 256, 5000])
def test_slots_are_a_permutation_that_can_be_undone(n):
    order = o.SlotOrder(n, key=9)
    slots = order.slots(np.arange(n))
    assert sorted(slots) == list(range(n))
    assert (order.sequences(slots) == np.arange(n)).all()
    if n > 100:
        assert (slots != o.SlotOrder(n, key=10).slots(np.arange(n))).any()
        assert np.corrcoef(slots, np.arange(n))[0, 1] < 0.2


def test_shards_give_every_text_back(documents, tmp_path):
    texts = [None, "", "short", "<|endoftext|> written out", "éü " * 900, "! ! !", "same", "same"]
    texts += [f"document {i} " * (i % 40) for i in range(200)]
    path = str(tmp_path / "docs")
    documents(list(enumerate(texts))).repartition(3).write.parquet(path)
    docs = documents([]).sparkSession.read.parquet(path)
    rows = o.write_training_order(docs, str(tmp_path / "shards"), sequence_tokens=64, shard_sequences=50).collect()
    shards = [np.fromfile(f, "<u2").reshape(-1, 65) for f in sorted(glob.glob(str(tmp_path / "shards/part-*")))]
    assert [len(s) for s in shards[:-1]] == [50] * (len(shards) - 1) and sum(map(len, shards)) == len(rows)
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    at = {r.slot: r for r in rows}
    order = o.SlotOrder(len(rows)).slots(np.arange(len(rows))).tolist()
    stream = np.concatenate([shards[at[s].shard][at[s].shard_row][: at[s].n_tokens] for s in order])
    library = Tokenizer.from_file(vocabulary_path())
    library.encode_special_tokens = True
    end = library.token_to_id("<|endoftext|>")
    encoded = {i: library.encode(x or "", add_special_tokens=False).ids for i, x in enumerate(texts)}
    found = [tuple(part) for part in np.split(stream, np.flatnonzero(stream == end) + 1)]
    assert sorted(f for f in found if f) == sorted((*ids, end) for ids in encoded.values())
    assert {i for r in rows for i in r.doc_ids} == set(encoded)


def test_order_does_not_depend_on_the_tasks(spark, documents, tmp_path):
    path = str(tmp_path / "docs")
    rows = [(i, f"text {i} " * (i * 7 % 90)) for i in range(3000)]
    # Small row groups, so that one file can be read by many tasks.
    documents(rows).repartition(2).write.option("parquet.block.size", 4096).parquet(path)
    results = []
    for split in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            docs = spark.read.parquet(path)
            tasks = docs.rdd.getNumPartitions()
            target = str(tmp_path / split)
            contents = o.write_training_order(docs, target, sequence_tokens=64, shard_sequences=100)
            rows = sorted(map(tuple, contents.collect()), key=lambda r: r[0])
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        listed = spark.read.json(f"{target}/shards.json").orderBy("shard").collect()
        assert [r.first_slot for r in listed] == [100 * i for i in range(len(listed))]
        assert sum(r.sequences for r in listed) == len(rows)
        results.append((tasks, rows, [(tmp_path / split / r.file).read_bytes() for r in listed]))
    assert results[0][0] < results[1][0]
    assert results[0][1:] == results[1][1:]


def test_empty_table_writes_nothing(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert o.write_training_order(docs, str(tmp_path / "none")).count() == 0
