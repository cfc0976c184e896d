"""Small incident rows, made up for the tests, covering the awkward cases of the date and key rules."""

import csv
import io

from blotter.sources.tables import CRIMES_SCHEMA

# Made-up incidents: a quoted comma, a lower-case arrest flag, '025', a
# 30 February, a month 13, junk dates, a null location and a null community.
EDGE_CSV = """\
1,HX1,1/5/14 0:30,100XX W OHARE ST,0820,THEFT,SIMPLE,STREET,TRUE,FALSE,1,1,1,25,06,1,1,2014,1/12/14 0:40,41.9,-87.9
2,HX1,01/06/14 09:15,100XX W OHARE ST,0820,THEFT,SIMPLE,,FALSE,FALSE,1,1,1,25,06,1,1,2014,1/10/14 0:40,,
3,HX3,2/30/14 23:59,001XX N MAIN ST,1310,CRIMINAL DAMAGE,,ALLEY,true,FALSE,1,1,1,025,14,1,1,2014,3/12/14 0:40,41.9,-87.6
4,HX4,12/31/13 9:00,001XX N MAIN ST,0910,MOTOR VEHICLE THEFT,"TRUCK, BUS",STREET,TRUE,FALSE,1,1,1,,07,1,1,2013,12/24/13 0:40,41.9,-87.6
5,HX5,7/4/13 9:45,001XX N MAIN ST,0910,MOTOR VEHICLE THEFT,AUTO,STREET,FALSE,FALSE,1,1,1,8,07,1,1,2013,7/4/13 23:00,41.9,-87.6
6,HX6,unknown,002XX N MAIN ST,1020,ARSON,BY FIRE,ALLEY,FALSE,FALSE,1,1,1,8,09,1,1,2014,3/1/14 0:40,41.9,-87.6
7,HX7,13/1/14 5:00,002XX N MAIN ST,0110,HOMICIDE,FIRST DEGREE,STREET,TRUE,FALSE,1,1,1,8,01A,1,1,2014,1/3/15 0:40,41.9,-87.6
"""


def edge_rows(text: str = EDGE_CSV) -> list[tuple]:
    rows = []
    for fields in csv.reader(io.StringIO(text)):
        rows.append(tuple(f if f != "" else None for f in fields))
    return rows


def edge_crimes(spark, text: str = EDGE_CSV):
    return spark.createDataFrame(edge_rows(text), CRIMES_SCHEMA)
