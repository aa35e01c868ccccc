import os

import pytest

from monthfold.llm.__main__ import main
from tests.llm.support import random_text
from tests.support import create_df


def test_commands_chain_from_pages_to_sequences_without_overwriting_output(
    spark, tmp_path
):
    # Synthetic pages: a duplicate pair, a unique page, and one that is too short.
    texts = [random_text(0), random_text(0), random_text(1), "Short."]
    pages = [
        (n, f"<nav>Home</nav><article>{text}</article>") for n, text in enumerate(texts)
    ]
    create_df(spark, "doc_id bigint, html string", pages).write.parquet(f"{tmp_path}/0")
    pack_command = f"pack --tokenizer {os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    for n, command in enumerate(["extract", "quality", "dedup", pack_command]):
        main(
            [
                *command.split(),
                "--input",
                f"{tmp_path}/{n}",
                "--output",
                f"{tmp_path}/{n + 1}",
            ]
        )

    [sequence] = spark.read.parquet(f"{tmp_path}/4").collect()
    assert (
        sorted(sequence.doc_ids) == [0, 2] and len(sequence.ids) == 4 * sequence.length
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["quality", "--input", f"{tmp_path}/1", "--output", f"{tmp_path}/4"])
