"""Reusable DataFrame transformations and the small fitted objects they produce."""
