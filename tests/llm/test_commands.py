"""Test the CLI end to end, from raw documents to shards and sequences, including model serialization."""

import numpy as np
import pytest

from basketmine.llm.commands import main
from basketmine.llm.decision_list import Condition, DecisionList
from basketmine.llm.language_id import LanguageModel
from basketmine.llm.model_files import load_model, save_model
from basketmine.llm.toxicity import ToxicityModel
from tests.helpers import make_df
from tests.llm.corpus import documents, prose
from tests.llm.test_chat import TURN_SCHEMA
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_reports import write_tables

MODELS = [
    DecisionList(
        [[Condition("n_words", False, 12.5), Condition("symbol_share", True, 0.1)]]
    ),
    LanguageModel(
        np.ones(3, np.float32),
        np.eye(2, 3, dtype=np.float32),
        ["de", "en"],
        np.array([0.2, 0.3]),
    ),
    ToxicityModel(np.zeros((4, 2)), np.eye(2), np.ones(2)),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        assert main([command, input_path, f"{tmp_path}/{command}", *options]) == 0
        return f"{tmp_path}/{command}"

    return run_command


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_model_serialization_round_trips(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model")
    assert repr(load_model(spark, type(model), f"{tmp_path}/model")) == repr(model)


def test_chained_commands_remove_injected_bad_data(spark, tmp_path, run):
    passage = prose("passage", 60)
    benchmark_item = prose("item", 25)
    clean = {doc_id: prose(doc_id, 80) for doc_id in range(50)} | {
        50: f"{prose(50, 80)} MIT License"
    }
    # The insult and the low-quality texts are synthetic.
    toxic = {
        doc_id: f"{prose(doc_id, 80)} blorphead blorphead" for doc_id in range(100, 120)
    }
    low_quality = {
        doc_id: prose(doc_id, 80).replace(" ", "#$ ") for doc_id in range(200, 212)
    }
    overlapping = {
        300: f"{prose(300, 80)}({passage})",
        301: f"{prose(301, 80)}[{passage}]",
    }
    other_dropped = {
        400: clean[0].upper(),
        401: f"{prose(401, 40)} {benchmark_item}",
        402: None,
    }
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in clean | toxic | low_quality
    ]
    write_tables(
        tmp_path,
        (clean | toxic | low_quality | overlapping | other_dropped).items(),
        labels,
        [benchmark_item],
    )
    raw_path = f"{tmp_path}/documents.parquet"
    labels = f"--labels={tmp_path}/labels.parquet"

    docs_path = run(
        "filter-toxicity", raw_path, "--model", run("train-toxicity", raw_path, labels)
    )
    docs_path = run(
        "filter-quality", docs_path, "--model", run("train-quality", raw_path, labels)
    )
    docs_path = run("cut-repeats", run("drop-near-duplicates", docs_path))
    docs_path = run(
        "decontaminate", docs_path, f"--benchmark={tmp_path}/benchmark.parquet"
    )
    docs_path = run(
        "scan-licenses",
        run("tag-languages", docs_path, "--model", run("train-languages", raw_path)),
    )

    expected_texts = clean | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    expected = [
        (doc_id, text, "xx", ["mit"] * (doc_id == 50))
        for doc_id, text in expected_texts.items()
    ]
    shards = spark.read.parquet(run("shard", docs_path, "--shards=2"))
    assert (
        sorted(
            map(
                tuple,
                shards.select("doc_id", "text", "language.lang", "licenses").collect(),
            )
        )
        == expected
    )
    sequences = spark.read.parquet(
        run("pack", docs_path, "--tokenizer", tokenizer_path(), "--end-id=50256")
    ).collect()
    token_ids = np.concatenate(
        [np.frombuffer(row.token_ids, "<u4")[: row.n_tokens] for row in sequences]
    )
    assert (token_ids == 50_256).sum() == len(expected_texts)


def test_format_chats_writes_training_examples(spark, tmp_path, run):
    # A synthetic conversation.
    make_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], TURN_SCHEMA
    ).write.parquet(f"{tmp_path}/turns")
    (example,) = spark.read.parquet(run("format-chats", f"{tmp_path}/turns")).collect()
    assert example.text[example.loss_start : example.loss_end] == "Yes"


def test_rejects_existing_output_and_wrong_model_type(spark, tmp_path, capsys):
    docs_path = f"{tmp_path}/docs"
    rules_path = f"{tmp_path}/rules"
    documents(spark, ["text"]).write.parquet(docs_path)
    save_model(spark, MODELS[0], rules_path)
    assert (
        main(["scan-licenses", docs_path, rules_path]) == 1
        and "already exists" in capsys.readouterr().err
    )
    assert (
        main(["filter-toxicity", docs_path, f"{tmp_path}/kept", "--model", rules_path])
        == 1
    )
    assert "holds no ToxicityModel" in capsys.readouterr().err
