from pathlib import Path

import pytest

from tests.llm.corpus import read_rows


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> list[str]:
    return [row["text"] for row in read_rows(sample, "documents")]
