import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class PackageBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "puzzleshelf"
        ), f"A task would have to import {module}.{name}."
        # Broadcast variables can only be loaded inside a task, so substitute the broadcast ID.
        return (
            int if module.endswith(".broadcast") else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Check that every function sent to executors unpickles without importing puzzleshelf."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, value) -> bytes:
        pickled = original_dumps(serializer, value)
        PackageBlockingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
