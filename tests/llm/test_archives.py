import base64
import hashlib
import zipfile

from lineqa.llm.archives import INDEX, Package, read_archives, write_archives
from lineqa.llm.files import random_access


def test_pages_round_trip(spark, scratch):
    """Pages made up for the test."""
    rows = [(1, "http://a/\n1", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (3, "u", None, 0), (4, "u", "", 0), (5, "u", "x\r\n\r\ny" * 9000, 0),
            (6, "u", "twice", 0), (6, "u", "twice", 0), (7, "u", "twice, other", 0), (7, "v", "new", 0), (None, "u", "no id", 0)]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload int"), scratch)
    found = read_archives(files).collect()
    bodies = {}
    for page_id, _, html, _ in rows:
        bodies.setdefault((html or "").encode(), []).append(page_id)
    assert len(found) == len(rows)
    for x in found:
        body = next(b for b in bodies if base64.b32encode(hashlib.sha1(b).digest()).decode() == x.payload_digest)
        assert x.page_id in bodies[body] and x.payload_bytes == len(body)
        if x.record_type == "response":
            assert x.payload == body and x.refers_to is None and (x.page_id is None or x.page_id == max(bodies[body]))
        else:
            assert x.record_type == "revisit" and x.payload is None and x.refers_to == max(bodies[body])
    assert sum(x.record_type == "response" for x in found) == len(bodies)
    path = files.first().path
    with zipfile.ZipFile(path.removeprefix("file:")) as package, random_access(path) as file:
        assert package.testzip() is None and package.read(INDEX) == Package(file).read(INDEX)
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)).count() == 0


def test_small_payloads_stay_whole(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    found = {x.page_id: x.refers_to for x in read_archives(write_archives(pages, scratch, 3)).collect()}
    assert found == {1: None, 2: None, 3: 4, 4: None}


def test_zip64_directory(tmp_path):
    """Many members force the wide directory."""
    path = str(tmp_path / "many.zip")
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):
            package.writestr(f"m{i}", str(i))
    with random_access(path) as file:
        package = Package(file)
        assert len(package.members) == 66_000 and package.read("m65999") == b"65999"
