"""Worker-level caching of vocabularies across tasks."""

import weakref

from querywake.llm.residents import one_task, resident


class SelfReferencingVocabulary:
    """Stub vocabulary with a reference cycle, like the one between a codec and its word encoder."""

    def __init__(self, file):
        self.file, self.owner = file, self


@resident
def load(file):
    return SelfReferencingVocabulary(file)


@resident
def load_otherwise(file):
    return SelfReferencingVocabulary(file)


def test_cached_vocabulary_is_reused_across_tasks():
    with one_task():
        vocabulary_ref = weakref.ref(load("a"))
    with one_task():
        assert load("a") is vocabulary_ref()


def test_unused_vocabulary_is_evicted_after_task():
    with one_task():
        vocabulary_ref = weakref.ref(load("a"))
    with one_task():
        assert vocabulary_ref() is not None
    assert vocabulary_ref() is None


def test_worker_caches_one_vocabulary_at_a_time():
    with one_task():
        vocabulary_refs = [
            weakref.ref(load("a")),
            weakref.ref(load("b")),
            weakref.ref(load_otherwise("b")),
        ]
    assert [ref() is not None for ref in vocabulary_refs] == [False, False, True]
