"""Readers for the raw tables and parsers for downloaded timetables, weather files and population payloads."""
