"""DataFrame -> DataFrame operators over invoice lines and customer tables."""
