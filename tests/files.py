"""Helpers for creating and inspecting files without Spark."""

from pathlib import Path


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    """Create the files under ``root`` and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def list_part_files(folder: Path) -> list[Path]:
    """List the part files in an output directory, sorted by name."""
    return sorted(folder.glob("part-*"))


def read_output_text(folder: Path) -> str:
    """Return the exact concatenated text of the part files in an output directory."""
    assert folder.is_dir()
    return b"".join(path.read_bytes() for path in list_part_files(folder)).decode()
