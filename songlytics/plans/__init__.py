"""The catalog's questions as DataFrame functions over typed rows."""
