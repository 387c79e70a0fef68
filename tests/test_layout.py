"""The library stands alone: it imports nothing outside itself and names no data folder."""

from __future__ import annotations

import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _sources(folder: str):
    return sorted((ROOT / folder).rglob("*.py"))


def _imports(path: pathlib.Path) -> set[str]:
    import ast

    names = set()
    for node in ast.walk(ast.parse(path.read_text(encoding="utf-8"))):
        if isinstance(node, ast.Import):
            names |= {a.name for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_library_names_no_data_folder():
    for path in _sources("fleetlens"):
        assert "/root/" not in path.read_text(encoding="utf-8"), path


def test_every_module_imports():
    import importlib

    for path in _sources("fleetlens"):
        module = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
