"""Writers: XML documents for the traffic simulator and the mismatch report."""
