"""Jobs on real files: listing, CSV files, workbooks, conversion and the whole refresh.

All files are made up for the tests, but for those of the inbox table.
"""

import csv
import hashlib
import io
import random
import zipfile

import pytest

from tarifflow.plans.folder_refresh import refresh_landing_folder
from tarifflow.session import write_text_file

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def put(root, files):
    for key, content in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def workbook(sheets, strings="", styles="", settings=""):
    """A small .xlsx file; ``sheets`` are (name, part, rows) in tab order."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        tabs = "".join(f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>' for n, (name, _, _) in enumerate(sheets))
        file.writestr("_rels/.rels", f'<Relationships><Relationship Id="x" Type="{LINK}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        file.writestr("xl/workbook.xml", f"<workbook {MAIN}>{settings}<sheets>{tabs}</sheets></workbook>")
        links = [(f"r{n}", "worksheet", part) for n, (_, part, _) in enumerate(sheets)] + [("s", "sharedStrings", "sharedStrings.xml"), ("t", "styles", "/xl/styles.xml")]
        file.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(f'<Relationship Id="{i}" Type="{LINK}/{k}" Target="{t}"/>' for i, k, t in links) + "</Relationships>")
        file.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        file.writestr("xl/styles.xml", f"<styleSheet {MAIN}>{styles}</styleSheet>")
        for _, part, rows in sheets:
            file.writestr(f"xl/{part}", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_a_written_file_takes_the_place_of_what_was_there(spark, tmp_path):
    target = tmp_path / "up 1" / "a.csv"
    target.mkdir(parents=True)
    (target / "part-0").write_text("old folder")
    for text in (["h", "1"], ["h", *map(str, range(3000))]):
        lines = spark.createDataFrame(list(enumerate(text))[::-1], "line_no long, line string").repartition(4)
        write_text_file(spark, lines, str(target))
        assert target.read_text() == "\n".join(text) + "\n"
    left = [p.name for p in target.parent.iterdir() if p.name not in ("a.csv", ".a.csv.crc")]
    assert len(left) == 1 and left[0].startswith(".a.csv.replaced-")  # nothing that was there is deleted


@pytest.fixture
def inbox(spark, odd, tmp_path):
    put(tmp_path / "landing", {r.object_key: bytes(r.content) for r in spark.read.parquet(f"{odd}/inbox_files.parquet").collect()})
    return tmp_path / "landing"


def test_refresh_of_a_folder_can_be_repeated(spark, odd, inbox, tmp_path):
    directory = spark.read.parquet(f"{odd}/supplier_directory.parquet")
    runs = [sorted(map(str, refresh_landing_folder(spark, str(inbox), directory, str(tmp_path / "out")).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
    newest = inbox / "inbox/public_rates_hn/up-ppumbzqba/public_rate_hn_20241231"
    assert newest.with_suffix(".csv").is_file()
    newest.with_suffix(".xlsx").write_bytes(b"PK broken")
    with pytest.raises(ValueError, match="public_rate_hn_20241231.xlsx"):
        refresh_landing_folder(spark, str(inbox), directory, str(tmp_path / "out"))
