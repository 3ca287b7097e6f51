import inspect
import io
import re

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class _PickleDependencyChecker(cloudpickle.CloudPickler):
    def persistent_id(self, value):
        if inspect.isfunction(value) or inspect.isclass(value):
            assert not re.match(r"lapsewatch(?!\.llm)", value.__module__ or ""), value


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail a test in which a task refers to code that does not travel with it."""
    dumps = CloudPickleSerializer.dumps

    def inspect_then_dump(serializer, task):
        _PickleDependencyChecker(io.BytesIO()).dump(task)
        return dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", inspect_then_dump)
