"""Writers for the supported output file formats."""
