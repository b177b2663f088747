import hashlib

import numpy as np
import pytest

from clicktide.llm import queries
from clicktide.llm.documents import keyed
from clicktide.llm.feistel import permute
from clicktide.llm.token_shards import Layout, read_sequences, write_token_shards
from tests.llm.corpora import create_dataframe, edge_case_rows, generate_text

ROWS = [
    (i * 7 % 100, generate_text(i, i) + "<|endoftext|>", "") for i in range(100)
] + edge_case_rows()


def pack_token_sequences(texts, vocabulary, seq_len):
    encoder = vocabulary.encoder()
    eos_id = vocabulary.first_free_id
    tokens = [
        token for text in texts for token in [*encoder.encode_ordinary(text), eos_id]
    ]
    return len(tokens), np.array(tokens + [eos_id] * (-len(tokens) % seq_len)).reshape(
        -1, seq_len
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(size):
    indices = np.arange(size)
    slots = permute(indices, size, "key")
    assert sorted(slots) == list(indices)
    assert list(permute(slots, size, "key", inverse=True)) == list(indices)


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(10**12, 10**12 + 5000)
    slots, other_slots = (permute(indices, 3 * 10**12, key) for key in ("one", "other"))
    for a, b in [(slots, other_slots), (slots, indices), (slots[1:], slots[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.06


def test_shards_contain_permuted_sequences_regardless_of_partitioning(
    spark, vocabulary, tmp_path
):
    docs_df = create_dataframe(spark, ROWS)
    path = str(tmp_path / "my shards")
    manifest = sorted(
        write_token_shards(docs_df, vocabulary, path, "k", 512, 150).collect()
    )
    texts = [row.text for row in keyed(docs_df).orderBy("id", "digest").collect()]
    n_tokens, expected = pack_token_sequences(texts, vocabulary, 512)

    stored = np.array(list(read_sequences(path)))
    assert (
        stored[permute(np.arange(len(expected)), len(expected), "k")] == expected
    ).all()
    assert [row.slot for row in manifest] == list(range(len(stored)))
    assert (
        sum(row.n_tokens for row in manifest) == n_tokens == Layout.load(path).n_tokens
    )
    assert {i for row in manifest for i in row.doc_ids} == {row[0] for row in ROWS}
    shard_contents = [
        file.read_bytes() for file in sorted(tmp_path.glob("*/shard-*.bin"))
    ]
    for row in manifest:
        sequence_bytes = shard_contents[row.shard][
            row.byte_offset : row.byte_offset + 1024
        ]
        assert sequence_bytes == expected[row.sequence].astype("<u2").tobytes()
        assert row.sha256 == hashlib.sha256(sequence_bytes).hexdigest()

    for slot in (149, 150, 151, len(stored) - 1, len(stored)):
        assert [list(row) for row in read_sequences(path, slot)] == stored[
            slot:
        ].tolist()
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, vocabulary, path)

    rerun_dir = tmp_path / "again"
    reordered_df = create_dataframe(spark, ROWS[::-1], partitions=1)
    write_token_shards(reordered_df, vocabulary, str(rerun_dir), "k", 512, 150)
    assert [
        file.read_bytes() for file in sorted(rerun_dir.glob("shard-*.bin"))
    ] == shard_contents


def test_query_writes_every_token(spark, shop_dir, sample_rows, vocabulary, tmp_path):
    manifest = (
        queries.training_sequences(spark, shop_dir, str(tmp_path))
        .orderBy("slot")
        .collect()
    )
    _, expected = pack_token_sequences(
        [text for _, text, _ in sorted(sample_rows)], vocabulary, 2048
    )
    stored = np.array(list(read_sequences(str(tmp_path))))
    assert (
        len(manifest) == len(expected)
        and (stored == expected[[r.sequence for r in manifest]]).all()
    )
