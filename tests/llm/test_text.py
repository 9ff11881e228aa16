"""Memory that Python workers keep between tasks."""

import numpy as np

from tidepool.llm import text


def test_a_worker_keeps_no_tables_after_its_task():
    @text.returning_memory
    def count(batches):
        for batch in batches:
            yield len(text.words(batch)[0])

    assert list(count([np.frombuffer(b"two words", np.uint8)] * 2)) == [2, 2]
    assert text._powers.cache_info().currsize == 0
