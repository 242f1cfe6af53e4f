"""Bundles stay complete when attempts of one task overlap and stop anywhere."""

import os
import zipfile
import zlib

import pytest

from ownerpack.config import TABLES
from ownerpack.sources.snapshot import EXPORT_LAYOUT, table_path
from ownerpack.storage import filesystem

FILES = {"items.json": b"[1]", "images/a-1.png": b"new"}


class StopsAfter:
    """A file system whose changes fail after a number of calls."""

    def __init__(self, fs, calls):
        self.fs, self.calls = fs, calls

    def __getattr__(self, name):
        def call(*args, **kwargs):
            if name != "get_file_info":
                self.calls -= 1
                if self.calls < 0:
                    raise ConnectionError("the attempt was stopped")
            return getattr(self.fs, name)(*args, **kwargs)
        return call


def write(folder, files):
    for name, data in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)


def read(folder):
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file()}


@pytest.mark.parametrize("name", ["a b", "a#b", "a%20b"])
def test_roots_with_special_characters(tmp_path, monkeypatch, name):
    monkeypatch.chdir(tmp_path)
    for root in (name, str(tmp_path / name)):
        assert filesystem(root)[1] == str(tmp_path / name)


def test_database_exports_name_the_user_table_differently():
    paths = {t: table_path("/dump", t, EXPORT_LAYOUT) for t in TABLES}
    assert os.path.dirname(paths["app_user"]) == "/dump/public.user/1" and os.path.dirname(paths["item"]) == "/dump/public.item/1"


def test_command_line_exports_a_database_dump_with_an_image_folder(spark, tmp_path):
    import shutil

    from ownerpack.__main__ import main

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in TABLES:
        if table != "assets":
            folder = tmp_path / f"dump/public.{'user' if table == 'app_user' else table}/1"
            folder.mkdir(parents=True)
            shutil.copy(f"{root}/{table}.parquet", folder / "part-0.parquet")
    images = tmp_path / "images"
    images.mkdir()
    for name, content in spark.read.parquet(f"{root}/assets.parquet").collect():
        (images / name).write_bytes(content)
    main(["export", str(tmp_path / "dump"), str(tmp_path / "out"), "--database-export", "--images", str(images)])
    folders, zips = (sorted(os.listdir(tmp_path / "out" / x)) for x in ("unzipped", "zipped"))
    assert folders and zips == sorted(f"{x}.zip" for x in folders)
    assert any((tmp_path / "out/unzipped").glob("*/images/*"))


def inodes(folder):
    return {p.stat().st_ino for p in folder.rglob("*") if p.is_file()}
