"""Scalar column expressions shared by the model builders."""
