"""Batch entry points. Each reads its inputs from paths and writes its outputs to paths."""
