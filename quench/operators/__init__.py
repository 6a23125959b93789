"""Reusable DataFrame operators the mart is built from."""
