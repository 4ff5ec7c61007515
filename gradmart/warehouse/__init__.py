"""The star schema: six dimension tables and two fact tables, built from cost rows and flattened postings.

Cost rows are ordered by ``row_no`` and postings by ``posting_no``, both to assign keys and to select "first" rows.
Table and column names, including ``TeritoryID`` and ``DimAtributes``, match those of the target databases.
"""
