"""Tests for atomic replacement of small files during concurrent reads."""

from concurrent.futures import ThreadPoolExecutor

from tallywatch.sources.files import FileSystem


def test_concurrent_reader_never_sees_partial_writes(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = tmp_path / "current.json"
    texts = ["old" * 1000, "new" * 2000]
    observed_texts = set()
    fs.keep_text(str(path), texts[0])

    def overwrite_repeatedly():
        for text in texts * 50:
            fs.keep_text(str(path), text)

    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(overwrite_repeatedly)
        while not write_future.done():
            observed_texts.add(path.read_text())
    write_future.result()
    assert observed_texts == set(texts)
    assert list(tmp_path.iterdir()) == [path]
