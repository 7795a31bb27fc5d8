"""Test that each CLI command reads its inputs and writes its result. All texts are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagetide.llm.commands import COMMANDS, main
from pagetide.llm.queries import CHAT_TOKENIZER
from tests.llm.corpora import prose

RNG = random.Random(4)
COPIED = prose(RNG, 100)
LEAKED = prose(RNG, 100)
LOGIN = "user=ada pwd=made-up"
TABLES = {
    "docs": {
        "doc_id": [1, 2, 3, 4],
        "text": [COPIED, COPIED, LEAKED, LOGIN],
        "lang": ["en"] * 4,
        "source": ["web"] * 4,
    },
    "labels": {"doc_id": [1, 4], "quality": [1, 0]},
    "items": {"item_id": [1], "text": [LEAKED]},
    "turns": {"conv_id": [1], "turn": [0], "role": ["assistant"], "text": ["yes"]},
}
# Maps each command line to an output column and a predicate on its values, ordered by ID.
CASES = {
    "filter-junk {docs} {labels}": ("doc_id", lambda ids: ids == [1, 2, 3]),
    "deduplicate {docs}": ("doc_id", lambda ids: ids == [1, 3, 4]),
    "decontaminate {docs} {items}": ("doc_id", lambda ids: ids == [1, 2, 4]),
    "cut-repeats {docs}": (
        "kept",
        lambda remaining: remaining[:3] == [b"", b"", LEAKED.encode()],
    ),
    "redact-secrets --mark # {docs}": (
        "text",
        lambda texts: texts[2:] == [LEAKED, "# #"],
    ),
    "locate-credentials {docs}": (
        "identifier",
        lambda spans: spans == [{"start": 0, "end": 8}],
    ),
    "score-likelihood {docs}": (
        "n_tokens",
        lambda counts: counts == [100, 100, 100, 2],
    ),
    "classify --neighbours 1 {docs} {labels}": (
        "score",
        lambda scores: scores[1::2] == [1, 0],
    ),
    "format-chats {turns} {tokenizer}": (
        "loss_mask",
        lambda masks: masks == [[0, 0, 1, 1]],
    ),
    "mix-sources {docs}": ("doc_id", lambda ids: ids[:3] == [1, 2, 3]),
    "shard --limit-bytes 1 {docs}": ("shard_id", lambda ids: len(set(ids)) == 4),
}


@pytest.fixture(scope="module")
def results(at_once, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("commands")
    paths = {"tokenizer": os.path.join(os.environ["TOKENIZER_DIR"], CHAT_TOKENIZER)}
    for name, columns in TABLES.items():
        paths[name] = tmp_dir / f"{name}.parquet"
        pq.write_table(pa.table(columns), paths[name])

    def run_command(spark, line):
        args = [arg.format(**paths) for arg in line.split()]
        output_path = str(tmp_dir / args[0])
        main([*args, output_path], spark)
        output_df = spark.read.parquet(output_path)
        return output_df.orderBy(output_df.columns[0]).toArrow()

    return at_once(run_command, CASES)


@pytest.mark.parametrize("line", CASES)
def test_command_writes_expected_output(results, line):
    column, predicate = CASES[line]
    assert predicate(results[line].result()[column].to_pylist())


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(CASES) == len(COMMANDS) and all(
        line.split()[0] in help_text for line in CASES
    )
