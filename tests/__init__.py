"""Tests for the harvestcast library."""
