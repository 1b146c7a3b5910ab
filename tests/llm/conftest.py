import pytest
from tokenizers import Tokenizer

from weirwatch.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use fewer shuffle partitions to limit task overhead for multi-pass operators on tiny data."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that converts a whole text to token IDs in one tokenizer call."""
    tokenizer_cache = {}

    def encode_text(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(resolve_tokenizer_path(name))
            tokenizer_cache[name].encode_special_tokens = True
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode_text
