import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def sample_quality(sample_dir) -> dict[int, int]:
    return dict(
        zip(
            *pq.read_table(
                f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"]
            )
            .to_pydict()
            .values()
        )
    )
