"""Runnable jobs: each reads the shop's tables from a folder and applies operators."""
