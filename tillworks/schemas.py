"""Explicit schemas for the sales data model. Readers never use schema inference.

A sale is a single transaction for one product. Timestamps are local, with no time zone, and
monetary amounts are decimals exact to the cent.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The eight fields of a sale as written by a till. The timestamp, price, quantity and total are
# still unvalidated strings.
TILL_RECORD = _schema(
    venta_id=LongType(),
    fecha_hora=StringType(),
    producto=StringType(),
    categoria=StringType(),
    precio_unit=StringType(),
    cantidad=StringType(),
    total=StringType(),
    proveedor_id=LongType(),
)

# `secuencia` is a record's unique sequence number in the feed; `recibido` is its arrival time.
RAW_SALES = StructType(
    [
        *_schema(secuencia=LongType()),
        *TILL_RECORD,
        *_schema(recibido=TimestampNTZType()),
    ]
)

CSV_LINES = _schema(
    linea_id=LongType(),
    archivo=StringType(),
    nro_linea=LongType(),
    texto=StringType(),
)

WORKBOOKS = _schema(libro_id=LongType(), archivo=StringType(), contenido=BinaryType())

CLEAN_SALES = _schema(
    venta_id=LongType(),
    fecha_hora=TimestampNTZType(),
    producto=StringType(),
    categoria=StringType(),
    precio_unit=MONEY,
    cantidad=LongType(),
    total=MONEY,
    proveedor_id=LongType(),
    fecha=DateType(),
    hora=IntegerType(),
    dia_sem=StringType(),
    mes=IntegerType(),
    semana=IntegerType(),
)

FACT = _schema(
    venta_id=LongType(),
    fecha_hora=TimestampNTZType(),
    producto_id=LongType(),
    cantidad=LongType(),
    precio_unit=MONEY,
    total=MONEY,
    hora=IntegerType(),
    dia_sem=StringType(),
    mes=IntegerType(),
    semana=IntegerType(),
)

PRODUCTS = _schema(
    producto_id=LongType(),
    producto=StringType(),
    categoria=StringType(),
    precio_referencia=MONEY,
    proveedor_id=LongType(),
)

SUPPLIERS = _schema(
    proveedor_id=LongType(),
    nombre=StringType(),
    ciudad=StringType(),
    telefono=StringType(),
)

SUPPLIER_CHANGES = StructType(
    [
        *_schema(cambio_id=LongType()),
        *SUPPLIERS,
        *_schema(modificado=TimestampNTZType()),
    ]
)

CATEGORIES = _schema(categoria=StringType())

DAILY_SUMMARY = _schema(
    fecha=DateType(),
    num_transacciones=LongType(),
    ingresos=MONEY_SUM,
    ticket_promedio=MONEY_SUM,
    unidades=LongType(),
)
