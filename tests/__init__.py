"""Test suite. Set TEST_DATA_DIR to the directory of sample tables for each scale factor."""
