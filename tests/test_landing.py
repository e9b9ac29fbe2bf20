"""Staging of landed CSV lines: headers, records, quoting, corrupt rows and file reading."""

import io
import os
import random
import zipfile

from tidemark.sources import workbooks


def test_workbook_without_cell_positions():
    # A made-up workbook whose rows and cells do not say where they are, but for one.
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="a" Target="worksheets/s.xml"/></Relationships>',
        "xl/worksheets/s.xml": f'<worksheet {main}><sheetData><row><c><v>1</v></c><c><v>2</v></c></row>'
                               '<row r="4"><c r="B4"><v>3</v></c><c><v>4</v></c></row><row><c><v>5</v></c></row></sheetData></worksheet>',
    }
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    assert [row[2:] for row in workbooks.decode_workbook("a.xlsx", packed.getvalue())] == [
        (1, ["1", "2", None], None), (4, [None, "3", "4"], None), (5, ["5", None, None], None)]


def parsed(text):
    """Records of a file read character by character, as (first line, fields), and the line of a quote left open."""
    found, fields, at, line, start = [], [], 0, 1, 1
    while True:
        value = None
        if text[at : at + 1] == '"':
            value, opened, at = "", start, at + 1
            while text[at : at + 1] != '"' or text[at : at + 2] == '""':
                if at >= len(text):
                    return found, opened
                line += text[at] == "\n"
                value += text[at]
                at += 1 + (text[at] == '"')
            at += 1
        end = min(i for i in (text.find(",", at), text.find("\n", at), len(text)) if i >= 0)
        fields.append(value + text[at:end] if value is not None else text[at:end] or None)
        at = end + 1
        if text[end : end + 1] != ",":
            found.append((start, fields))
            line += 1
            fields, start = [], line
            if end >= len(text):
                return found, None
