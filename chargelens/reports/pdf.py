"""Render a memo as a single-page PDF.

Values use Courier because every viewer supports it and its fixed width makes line wrapping exact.
"""

import textwrap
from collections.abc import Mapping, Sequence

# US Letter, in points.
_WIDTH, _HEIGHT, _MARGIN = 612, 792, 48
_BODY_TOP, _BODY_BOTTOM = 704, 60
_FONT_SIZE = 9.0
_LINE_SPACING = 1.45
_COURIER_WIDTH = 0.6
_LABEL_WIDTH_CHARS = 23
_FONTS = {"Plain": "Helvetica", "Bold": "Helvetica-Bold", "Fixed": "Courier"}


def render_page(
    title: str, subtitle: str, sections: Sequence[Mapping], footer: str
) -> bytes:
    """Render a page with a header, ``sections`` of labelled Latin-1 values, and a footer.

    Content is never truncated: the font size is reduced until everything fits on the page.
    """
    size = _FONT_SIZE
    while (
        len(lines := _wrap_sections(sections, size)) * size * _LINE_SPACING
        > _BODY_TOP - _BODY_BOTTOM
    ):
        size *= 0.9

    commands = [
        _draw_text("Bold", 17, _MARGIN, 744, title),
        _draw_text("Plain", 9, _MARGIN, 728, subtitle),
        _draw_band(720, 1, grey=0),
        _draw_text("Plain", 8, _MARGIN, 36, footer),
    ]
    for line_no, (heading, label, value) in enumerate(lines):
        y = _BODY_TOP - line_no * size * _LINE_SPACING
        if heading:
            commands.append(_draw_band(y - 0.35 * size, _LINE_SPACING * size, grey=0.9))
        commands.append(
            _draw_text(
                "Bold" if heading else "Plain", size, _MARGIN, y, heading or label
            )
        )
        value_x = _MARGIN + _LABEL_WIDTH_CHARS * size * _COURIER_WIDTH
        commands.append(_draw_text("Fixed", size, value_x, y, value))
    return _build_document("\n".join(filter(None, commands)).encode("latin-1"))


def _wrap_sections(
    sections: Sequence[Mapping], size: float
) -> list[tuple[str, str, str]]:
    """Wrap sections at the given font size and return a (heading, label, value) tuple per line."""
    width = int((_WIDTH - 2 * _MARGIN) / (size * _COURIER_WIDTH)) - _LABEL_WIDTH_CHARS
    lines = []
    for section in sections:
        lines += [("", "", ""), (section["heading"], "", "")]
        for row in section["rows"]:
            first, *rest = textwrap.wrap(row["value"], width) or [""]
            lines += [("", row["label"], first), *(("", "", part) for part in rest)]
    return lines


def _draw_text(font: str, size: float, x: float, y: float, text: str) -> str:
    escaped = text.translate({ord(char): f"\\{char}" for char in "\\()"})
    return (
        f"BT /{font} {size:.3f} Tf {x:.3f} {y:.3f} Td ({escaped}) Tj ET" if text else ""
    )


def _draw_band(y: float, height: float, grey: float) -> str:
    return f"q {grey} g {_MARGIN - 4} {y:.3f} {_WIDTH - 2 * _MARGIN + 8} {height:.3f} re f Q"


def _build_document(content_stream: bytes) -> bytes:
    fonts = " ".join(
        f"/{key} << /Type /Font /Subtype /Type1 /BaseFont /{name} /Encoding /WinAnsiEncoding >>"
        for key, name in _FONTS.items()
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>",
        f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 {_WIDTH} {_HEIGHT}] /Contents 4 0 R "
        f"/Resources << /Font << {fonts} >> >> >>".encode(),
        b"<< /Length %d >>\nstream\n%s\nendstream"
        % (len(content_stream), content_stream),
    ]
    body = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_no, content in enumerate(objects, start=1):
        xref += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_no, content)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\n" % (len(objects) + 1)
    return body + xref + trailer + b"startxref\n%d\n%%%%EOF\n" % len(body)
